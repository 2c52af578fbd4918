"""Configuration objects and fixed vocabularies of the catalog engine.

Every job takes its parameters from one of these frozen dataclasses, so a run
is fully described by the values it was given and can be recorded as a
manifest next to its outputs.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

# Required payload columns of a platform export, in the order used when a file
# is reported as lacking some of them.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "title", "type", "release_year", "duration", "listed_in", "country", "cast",
)

# Raw payload columns an export line may carry; all are read as text.
RAW_COLUMNS: tuple[str, ...] = (
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
)

# Field values that mean "no value" in delivered exports. A field exactly
# equal to one of these (the empty string included) is read as null. These are
# the standard missing-value spellings of CSV tooling.
NULL_MARKERS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# The catalog's sixteen columns, in their fixed order.
CATALOG_COLUMNS: tuple[str, ...] = (
    "title_id", "platform", "title", "type", "release_year",
    "duration_mins", "duration_seasons",
    "listed_in", "country", "cast",
    "genres", "countries", "cast_list",
    "n_genres", "n_countries", "n_cast",
)

# Distance names accepted by the similarity search, besides "cosine".
DISTANCE_METRICS: tuple[str, ...] = (
    "euclidean", "l2", "minkowski", "sqeuclidean", "manhattan", "l1",
    "cityblock", "chebyshev", "hamming", "jaccard", "dice",
)
SUPPORTED_METRICS: tuple[str, ...] = ("cosine",) + DISTANCE_METRICS

# Default bin edges of the numeric feature blocks; intervals are [lo, hi).
YEAR_BINS: tuple[int, ...] = (0, 1980, 1990, 2000, 2010, 2020, 2030)
MOVIE_MINS_BINS: tuple[int, ...] = (0, 60, 80, 100, 120, 150, 10000)
TV_SEASONS_BINS: tuple[int, ...] = (0, 1, 2, 3, 5, 10, 100)
N_CAST_BINS: tuple[int, ...] = (0, 1, 3, 6, 10, 20, 10000)


@dataclass(frozen=True)
class CoreFeatureConfig:
    """Parameters of the core feature matrix (genres, countries, type, bins)."""

    top_genres: int = 30
    top_countries: int = 25
    year_bins: tuple[int, ...] = YEAR_BINS
    movie_mins_bins: tuple[int, ...] = MOVIE_MINS_BINS
    tv_seasons_bins: tuple[int, ...] = TV_SEASONS_BINS
    include_n_cast: bool = True
    n_cast_bins: tuple[int, ...] = N_CAST_BINS

    def as_record(self) -> dict:
        """The parameters stored in the feature metadata."""
        return {
            "top_genres": self.top_genres,
            "top_countries": self.top_countries,
            "year_bins": list(self.year_bins),
            "movie_mins_bins": list(self.movie_mins_bins),
            "tv_seasons_bins": list(self.tv_seasons_bins),
            "include_n_cast": self.include_n_cast,
        }


@dataclass(frozen=True)
class CastFeatureConfig:
    """Parameters of the cast feature matrix (top actors and cast-size bins)."""

    top_actors: int = 200
    include_n_cast: bool = True
    n_cast_bins: tuple[int, ...] = N_CAST_BINS

    def as_record(self) -> dict:
        return {"top_actors": self.top_actors, "include_n_cast": self.include_n_cast}


@dataclass(frozen=True)
class ClusterConfig:
    """Parameters of a clustering run."""

    method: str = "kmeans"
    k: int = 12
    random_state: int = 42
    use_cosine: bool = True
    max_iter: int = 300
    sample_size: int = 5000


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters of a similarity search."""

    metric: str = "cosine"
    k: int = 10
    include_self: bool = False
    include_catalog_cols: tuple[str, ...] = ("title", "platform", "type", "release_year")


@dataclass(frozen=True)
class RunConfig:
    """Parameters of the whole batch run, recorded as its manifest."""

    k: int = 12
    use_cosine: bool = True
    top_genres: int = 30
    top_countries: int = 25
    top_actors: int = 200
    build_cast: bool = False
    random_state: int = 42
    extra: dict = field(default_factory=dict, compare=False, repr=False)

    def manifest(self) -> dict:
        record = asdict(self)
        record.pop("extra")
        return record
