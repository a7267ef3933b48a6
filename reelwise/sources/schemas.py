"""Declared schemas and type conversion rules for the input tables."""

_VIEW_ID_FIELDS = {
    "adventurer_id": "string",
    "content_id": "string",
    "publisher_id": "string",
    "playlist_id": "string",
}
_ITEM_ATTRIBUTE_FIELDS = {
    "studio": "string",
    "title": "string",
    "genre_id": "string",
    "minutes": "double",
    "language_code": "string",
    "duration_seconds": "double",
}
_SUBSCRIPTION_EVENT_SCHEMA = {
    "adventurer_id": "string",
    "publisher_id": "string",
    "event_day_index": "int",
}
_APP_OPEN_SCHEMA = {
    "adventurer_id": "string",
    "publisher_id": "string",
    "playlist_id": "string",
}

VIEW_LOG_SCHEMA = {
    **_VIEW_ID_FIELDS,
    "seconds_viewed": "double",
    "watch_ratio": "double",
    "event_day_index": "int",
}

SCHEMAS = {
    "train_views": VIEW_LOG_SCHEMA,
    "test_views": VIEW_LOG_SCHEMA,
    "view_feed": {
        "report_id": "bigint",
        "view_id": "bigint",
        **_VIEW_ID_FIELDS,
        "seconds_viewed": "double",
        "viewed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "content_metadata": {"content_id": "string", **_ITEM_ATTRIBUTE_FIELDS},
    "content_changes": {
        "change_id": "bigint",
        "content_id": "string",
        "changed_at": "timestamp_ntz",
        "is_removed": "boolean",
        **_ITEM_ATTRIBUTE_FIELDS,
    },
    "subscriptions": _SUBSCRIPTION_EVENT_SCHEMA,
    "cancellations": _SUBSCRIPTION_EVENT_SCHEMA,
    "app_opens": _APP_OPEN_SCHEMA,
    "dated_app_opens": {**_APP_OPEN_SCHEMA, "event_day_index": "int"},
    "adventurers": {"adventurer_id": "string", "age": "int", "home_region": "string"},
    "publishers": {"publisher_id": "string", "publisher_name": "string"},
    "recommendations": {
        "adventurer_id": "string",
        "rec_rank": "int",
        "content_id": "string",
    },
    "requested_users": {"adventurer_id": "string"},
    "neighbors": {
        "content_id": "string",
        "neighbor_content_id": "string",
        "neighbor_rank": "int",
        "similarity": "double",
    },
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}

# Maps each declared type to the stored types that can be cast to it without changing meaning.
_CONVERTIBLE_TYPES = {
    "string": {"string", *_INTEGER_TYPES},
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": {"double", "float", "decimal", *_INTEGER_TYPES},
    "boolean": {"boolean"},
    "timestamp_ntz": {"timestamp_ntz", "timestamp"},
}


def is_convertible(stored_type: str, declared_type: str) -> bool:
    """Return whether the stored SQL type is compatible with the declared type."""
    return (
        stored_type == "void"
        or stored_type.partition("(")[0] in _CONVERTIBLE_TYPES[declared_type]
    )


def build_cast_sql(name: str, stored_type: str, declared_type: str) -> str:
    """Build SQL to cast a column to its declared type. Timestamps become UTC ``timestamp_ntz``."""
    if stored_type == declared_type:
        return name
    if stored_type == "timestamp":
        epoch = "TIMESTAMP_NTZ '1970-01-01'"
        return f"timestampadd(MICROSECOND, unix_micros({name}), {epoch}) AS {name}"
    return f"CAST({name} AS {declared_type}) AS {name}"


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {declared_type}" for name, declared_type in SCHEMAS[table].items()
    )
