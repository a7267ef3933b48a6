"""Collaborative filtering (CF) jobs: neighbour search, incremental updates and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.columns import ITEM, LIST_COLUMNS, USER
from reelwise.functions.engagement import is_qualified_view
from reelwise.models import explanations, interactions, neighbor_tables, scoring
from reelwise.models.audience_leaders import find_approximate_neighbors
from reelwise.models.audience_neighbors import find_audience_neighbors, find_stale_items
from reelwise.models.coherence import compute_coherence
from reelwise.plans import tables
from reelwise.plans.run import Run
from reelwise.session import materialize
from reelwise.settings import DEFAULTS, Settings
from reelwise.sources.deliveries import LEDGER, get_pending_batch
from reelwise.sources.inputs import Source


def cf_neighbors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save each item's nearest neighbours by audience similarity as the reusable CF model."""
    return tables.cf_neighbors(Run(spark, source, output, settings))


def approx_cf_neighbors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    skipped_users: int = 4,
) -> DataFrame:
    """Save approximate CF neighbours, for logs with too many heavy users for an exact search.

    Each item's ``skipped_users`` heaviest viewers contribute only their most likely candidates; a
    lower value improves recall at a higher cost. Similarities are exact cosines to nine decimals,
    and the schema matches the exact neighbour table, so scoring can use either.
    """
    run = Run(spark, source, output, settings)
    neighbors = find_approximate_neighbors(
        tables.strengths(run), settings.cf_neighbors, skipped_users
    )
    return run.save("approx_cf_neighbors_top{cf_neighbors}", neighbors)


def cf_neighbors_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    batch_id: str | None = None,
) -> DataFrame:
    """Incrementally update the stored strengths and neighbours from the batch in ``test_views``.

    The first run initializes the state from ``train_views``; later runs never reread them. Only
    neighbour lists that the batch may have changed are recomputed, and ``previous_rank`` records
    their prior ranks. Updates are idempotent: a batch is identified by ``batch_id``, or else by its
    file contents, so replaying it from any path is a no-op.
    """
    run = Run(spark, source, output, settings)
    incoming_views = run.inputs.read_by_file("test_views", *tables.FEEDBACK_COLUMNS)
    store = run.versions("cf_state_top{cf_neighbors}_threshold{threshold:g}")
    snapshot = store.latest()
    if snapshot is None:
        initial_state = {
            "strengths": tables.strengths(run),
            "neighbors": tables.cf_neighbors(run),
        }
        snapshot = store.commit(0, initial_state)
    pending_batch = get_pending_batch(incoming_views, snapshot, batch_id)
    if pending_batch is None:
        return snapshot.read("neighbors")

    views = interactions.filter_qualified_views(pending_batch.rows, settings.threshold)
    neighbors = snapshot.read("neighbors")
    batch_strengths = materialize(interactions.compute_strengths(views))
    merged_strengths = materialize(
        interactions.add_strengths(snapshot.read("strengths"), batch_strengths)
    )
    stale_items = materialize(
        find_stale_items(batch_strengths, merged_strengths, neighbors)
    )
    recomputed_neighbors = find_audience_neighbors(
        merged_strengths, settings.cf_neighbors, only=stale_items
    )
    updated_neighbors = neighbor_tables.upsert_neighbor_lists(
        neighbors, stale_items, recomputed_neighbors
    )
    state = {
        "strengths": merged_strengths,
        "neighbors": updated_neighbors,
        LEDGER: pending_batch.ledger,
    }
    return store.commit(snapshot.number + 1, state).read("neighbors")


def cf_rescore_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute all users' recommendations from train and test views, using the saved neighbours.

    The neighbours come from the train split alone, and are built only if the output directory has
    no complete table for these files and settings.
    """
    run = Run(spark, source, output, settings)
    views = run.read("test_views", *tables.FEEDBACK_COLUMNS)
    test_strengths = interactions.compute_strengths(
        interactions.filter_qualified_views(views, settings.threshold)
    )
    neighbors, merged_strengths = run.together(
        tables.cf_neighbors,
        lambda: materialize(
            interactions.add_strengths(tables.strengths(run), test_strengths)
        ),
    )
    recommendations = scoring.recommend(
        merged_strengths, neighbors, settings.list_length
    )
    return run.save("cf_rescored_top{list_length}", recommendations)


def cf_recs_never_viewed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter CF recommendations to items the user has never viewed in either split."""
    return never_viewed(Run(spark, source, output, settings))


def cf_rec_explanations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Break down each CF recommendation's score into contributions from watched items."""
    run = Run(spark, source, output, settings)
    strengths = tables.strengths(run)
    neighbors = tables.cf_neighbors(run)
    recommendations = materialize(
        scoring.recommend(strengths, neighbors, settings.list_length)
    )
    return explanations.compute_item_contributions(
        recommendations, strengths, neighbors
    )


def cf_unreachable_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the items that CF can never recommend, along with their missed demand."""
    run = Run(spark, source, output, settings)
    run.check(
        tables.cf_neighbors, content_metadata=[ITEM], test_views=tables.FEEDBACK_COLUMNS
    )
    train, test = (
        run.read(split, *tables.FEEDBACK_COLUMNS)
        for split in ("train_views", "test_views")
    )
    items = run.read("content_metadata", ITEM)
    neighbors = tables.cf_neighbors(run)
    return explanations.find_unreachable_items(
        items, neighbors, train, test, settings.threshold
    )


def history_coherence(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how often items in a user's history are neighbours or have neighbours in common.

    When neighbourhoods overlap, several items support each candidate, so recommendations are more
    reliable.
    """
    run = Run(spark, source, output, settings)
    return compute_coherence(tables.strengths(run), tables.cf_neighbors(run))


def item_neighbor_groups(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group mutual top-3 neighbours to identify dense clusters and isolated items."""
    run = Run(spark, source, output, settings)
    items = tables.strengths(run).select(ITEM).distinct()
    return neighbor_tables.group_mutual_neighbors(items, tables.cf_neighbors(run))


def neighbor_agreement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure the overlap between each item's CF neighbours and content neighbours.

    ``explained_share`` is the fraction of the item's audience similarity that comes from content
    neighbours. A low value means the content model is a poor proxy for viewing data.
    """
    run = Run(spark, source, output, settings)
    return neighbor_tables.compute_neighbor_overlap(
        *run.together(tables.cf_neighbors, tables.content_neighbors)
    )


def never_viewed(run: Run) -> DataFrame:
    """Return CF recommendations excluding items viewed in either split, without backfilling."""
    run.check(tables.cf_lists, test_views=[USER, ITEM])
    # Recommendations already exclude items for which the user has a qualified train view.
    is_qualified = is_qualified_view(run.settings.threshold).eqNullSafe(True)
    unqualified_views = (
        run.read("train_views", *tables.FEEDBACK_COLUMNS)
        .filter(~is_qualified)
        .select(USER, ITEM)
    )
    seen = interactions.seen_pairs(
        unqualified_views.union(run.read("test_views", USER, ITEM))
    )
    return scoring.exclude_seen_items(tables.cf_lists(run), seen).select(
        *LIST_COLUMNS, "original_rank"
    )
