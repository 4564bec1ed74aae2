"""Reporting years, thresholds and weights shared by all jobs."""

from dataclasses import dataclass, replace

from schoolmark import labels


@dataclass(frozen=True)
class GapGroup:
    """A student group whose achievement is compared with the all-students baseline.

    `code` identifies the group in the yearly feed and `subcategory` identifies it in the detail sheet.
    Gaps of more than `gap_limit` points are flagged as large.
    """

    code: str
    subcategory: str
    chart_label: str
    gap_limit: float

    @property
    def score_column(self) -> str:
        return f"ach_{self.code.lower()}"

    @property
    def gap_column(self) -> str:
        return f"ach_gap_{self.code.lower()}"

    @property
    def flag_column(self) -> str:
        return f"large_gap_{self.code.lower()}"


@dataclass(frozen=True)
class Weights:
    """Indicator weights for the composite score."""

    achievement: float = 0.30
    growth: float = 0.30
    graduation: float = 0.20
    dropout: float = 0.10
    postsecondary: float = 0.10


@dataclass(frozen=True)
class Rules:
    """Accountability rules for one reporting year.

    When `repair` is disabled, the load preserves the known data issues needed to reproduce the
    published figures. See the README for what changes when it is enabled.
    """

    year: int = 2024
    first_rated_year: int = 2019
    first_scored_year: int = 2022
    untested_years: tuple[int, ...] = (2020, 2021)

    min_group_size: int = 20
    anomaly_z: float = 2.0
    outlier_z: float = 3.0

    high_growth: float = 55
    low_growth: float = 40
    high_percentile: float = 60
    low_percentile: float = 40

    gap_groups: tuple[GapGroup, ...] = (
        GapGroup("FRL", labels.LOW_INCOME, "FRL eligible", 20),
        GapGroup("ELL", labels.MULTILINGUAL, "Multilingual", 20),
        GapGroup("IEP", labels.DISABILITIES, "Students w/ IEP", 25),
    )
    weights: Weights = Weights()

    repair: bool = False

    @property
    def rated_years(self) -> range:
        return range(self.first_rated_year, self.year + 1)

    @property
    def scored_years(self) -> range:
        return range(self.first_scored_year, self.year + 1)

    def repaired(self) -> "Rules":
        """Return a copy of these rules with repairs enabled."""
        return replace(self, repair=True)


DEFAULT_RULES = Rules()
REPAIRED_RULES = DEFAULT_RULES.repaired()
