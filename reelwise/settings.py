"""Model parameters shared by all jobs."""

from dataclasses import dataclass, field


def _setting(default, description: str):
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class Settings:
    """Model parameters. Each one is also a command-line option."""

    threshold: float = _setting(0.6, "least watch ratio of a qualified view")
    list_length: int = _setting(10, "recommendations per user")
    cf_neighbors: int = _setting(50, "neighbours per item in collaborative filtering")
    content_neighbors: int = _setting(100, "neighbours per item in the content model")
    vocabulary_size: int = _setting(20_000, "most title terms kept")
    half_life_days: float = _setting(
        48.0, "days after which a view counts half for trending"
    )
    pool_size: int | None = _setting(
        5000, "trending candidates; 0 or less means unlimited"
    )
    train_share: float = _setting(
        0.8, "share of dated views that go to the train split"
    )
    clusters: int = _setting(5, "number of personas")
    seed: int = _setting(42, "seed of clustering, factor learning and hold-outs")
    churn_days: int = _setting(60, "horizon of idleness and of churn prediction")

    def __post_init__(self) -> None:
        positive_fields = (
            "list_length",
            "cf_neighbors",
            "content_neighbors",
            "vocabulary_size",
            "half_life_days",
            "clusters",
            "churn_days",
        )
        for name in positive_fields:
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        if not 0 <= self.train_share <= 1:
            raise ValueError(
                f"train_share must lie between 0 and 1, not {self.train_share}"
            )


DEFAULTS = Settings()
