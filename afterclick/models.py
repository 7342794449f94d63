"""Delay bands and the two record linkage models.

A model is plain data. It scores a pair from its comparison columns (the delay, and 0/1 agreement flags for
location and device) and exposes the range of delays at which a link is possible. Blocking uses that range to skip
all other pairs without changing the result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

from afterclick.functions.numbers import ColumnOrNumber, as_column
from afterclick.functions.similarity import temporal_similarity

# Scores are sums of decimals stored as doubles, so threshold comparisons allow for floating-point error.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Band:
    """An inclusive range of delays, from `lo` to `hi` seconds."""

    lo: int
    hi: int

    def __post_init__(self) -> None:
        if self.lo > self.hi:
            raise ValueError(f"a band cannot run from {self.lo} down to {self.hi}")

    @classmethod
    def spanning(cls, bands: Iterable["Band"]) -> "Band":
        lower_bounds, upper_bounds = zip(*((band.lo, band.hi) for band in bands))
        return cls(min(lower_bounds), max(upper_bounds))

    @property
    def width(self) -> int:
        return self.hi - self.lo + 1

    def holds(self, delay: ColumnOrNumber = "t_intent_time") -> Column:
        return as_column(delay).between(self.lo, self.hi)


# Delays at which a post can result from a share, and a control band of impossible delays to measure chance pairs.
PLAUSIBLE_BAND = Band(0, 1200)
CONTROL_BAND = Band(-605, -10)
OBSERVED_BAND = Band.spanning([CONTROL_BAND, PLAUSIBLE_BAND])
SAME_SECOND_BAND = Band(0, 0)


class ComparisonColumns(NamedTuple):
    """The input columns a model scores. Override a field with another column or a constant for what-if analysis."""

    delay: ColumnOrNumber = "t_intent_time"
    location: ColumnOrNumber = "score_location"
    device: ColumnOrNumber = "score_device"


DEFAULT_COMPARISON_COLUMNS = ComparisonColumns()


def meets_threshold(score: ColumnOrNumber, threshold: ColumnOrNumber) -> Column:
    return as_column(score) >= as_column(threshold) - SCORE_TOLERANCE


class LinkModel(ABC):
    """A model that scores each pair independently and links it if the score meets a threshold."""

    name: ClassVar[str]
    score_name: ClassVar[str]
    threshold: float

    @abstractmethod
    def parts(
        self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS
    ) -> dict[str, Column]:
        """Return the intermediate score components, keyed by column name."""

    @abstractmethod
    def score(self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS) -> Column:
        """Return the match score of a pair."""

    @abstractmethod
    def distant_score(self, location: int, device: int) -> float:
        """Return the score of a pair whose delay is unknown or outside `time_band`."""

    @property
    @abstractmethod
    def time_band(self) -> Band:
        """The range of delays that count as evidence of a match."""

    @property
    def link_band(self) -> Band:
        """The range of delays outside which a pair is classified as if its delay were unknown."""
        return self.time_band

    @property
    def bounded_band(self) -> Band:
        """`link_band`, for jobs that need a bounded delay. Raises `ValueError` if the model can link pairs outside it."""
        if self.distant_links:
            raise ValueError(
                f"this job needs a limit on the delay, but {self} links pairs at any delay"
            )
        return self.link_band

    def accepts(
        self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS
    ) -> Column:
        return meets_threshold(self.score(columns), self.threshold)

    @property
    def distant_links(self) -> set[tuple[int, int]]:
        """The (location, device) agreement patterns that meet the threshold without any evidence from the delay."""
        patterns = ((0, 0), (0, 1), (1, 0), (1, 1))
        return {
            p
            for p in patterns
            if self.distant_score(*p) >= self.threshold - SCORE_TOLERANCE
        }


@dataclass(frozen=True)
class TimeDecay:
    """Parameters of `temporal_similarity`, in seconds."""

    scale: float = 110
    offset: float = 5
    origin: float = 5
    lo: int = 0
    hi: int = 300

    def __post_init__(self) -> None:
        if self.scale <= 0 or self.offset < 0 or self.hi - self.lo < 2:
            raise ValueError(
                f"{self} needs scale > 0, offset >= 0 and a whole second between lo and hi"
            )

    def similarity(self, delay: ColumnOrNumber = "t_intent_time") -> Column:
        return temporal_similarity(delay, **asdict(self))

    def band_reaching(self, similarity: float) -> Band:
        """Return a band containing every delay with at least the given similarity."""
        lo, hi = self.lo + 1, self.hi - 1
        percent = min(math.ceil(100 * similarity - 1e-6), 100)
        if percent <= 0:
            return Band(lo, hi)
        radius = self.offset - self.scale * math.log2((percent - 0.5) / 100) + 1e-6
        min_delay = math.ceil(self.origin - radius)
        max_delay = math.floor(self.origin + radius)
        return Band(
            *sorted(min(max(delay, lo), hi) for delay in (min_delay, max_delay))
        )


@dataclass(frozen=True)
class CostModel(LinkModel):
    """A weighted sum of temporal similarity, location agreement and device agreement.

    With the defaults, a pair links at a delay of 1 to 10 seconds, up to 74 if one field agrees and up to 183 if both do.
    """

    name: ClassVar[str] = "cost"
    score_name: ClassVar[str] = "match_score"

    decay: TimeDecay = TimeDecay()
    time_weight: float = 3.0
    location_weight: float = 1.0
    device_weight: float = 1.0
    threshold: float = 3.0

    def parts(
        self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS
    ) -> dict[str, Column]:
        return {"sim_intent_time": self.decay.similarity(columns.delay)}

    def score(self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS) -> Column:
        return (
            self.decay.similarity(columns.delay) * self.time_weight
            + as_column(columns.location) * self.location_weight
            + as_column(columns.device) * self.device_weight
        )

    def distant_score(self, location: int, device: int) -> float:
        return location * self.location_weight + device * self.device_weight

    @property
    def time_band(self) -> Band:
        return self.decay.band_reaching(0)

    @property
    def link_band(self) -> Band:
        if self.time_weight <= 0:
            return self.time_band
        max_field_score = max(self.location_weight, 0) + max(self.device_weight, 0)
        min_time_score = self.threshold - SCORE_TOLERANCE - max_field_score
        return self.decay.band_reaching(min_time_score / self.time_weight)


@dataclass(frozen=True)
class FieldWeights:
    """A field's agreement and disagreement weights, in bits."""

    agree: float
    disagree: float

    @classmethod
    def from_rates(cls, m: float, u: float) -> "FieldWeights":
        """Compute the weights from a field's agreement rates among matches (`m`) and non-matches (`u`)."""
        return cls(math.log2(m / u), math.log2((1 - m) / (1 - u)))

    def weigh(self, agrees: Column) -> Column:
        return when(agrees, float(self.agree)).otherwise(float(self.disagree))

    def weight(self, agrees: int) -> float:
        return self.agree if agrees else self.disagree


@dataclass(frozen=True)
class ProbabilisticModel(LinkModel):
    """A Fellegi-Sunter model, which sums one agreement or disagreement weight per field.

    Time agrees when the delay is strictly between 0 and `time_limit`. With the defaults, a pair links only
    when all three fields agree.
    """

    name: ClassVar[str] = "probabilistic"
    score_name: ClassVar[str] = "prob_score_summed"

    time: FieldWeights = FieldWeights(6.2, -1.8)
    location: FieldWeights = FieldWeights(6.2, -1.8)
    device: FieldWeights = FieldWeights(2.3, -5.6)
    time_limit: int = 120
    threshold: float = 9.03

    def __post_init__(self) -> None:
        if self.time_limit < 2:
            raise ValueError(
                f"no delay lies between 0 and a time limit of {self.time_limit}"
            )

    def agreements(
        self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS
    ) -> dict[str, Column]:
        """Return a boolean agreement column for each field, keyed by field name."""
        return {
            "time": self.time_band.holds(columns.delay).eqNullSafe(True),
            "location": as_column(columns.location) == 1,
            "device": as_column(columns.device) == 1,
        }

    def parts(
        self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS
    ) -> dict[str, Column]:
        agreements = self.agreements(columns).items()
        return {
            f"prob_score_{field}": getattr(self, field).weigh(agrees)
            for field, agrees in agreements
        }

    def score(self, columns: ComparisonColumns = DEFAULT_COMPARISON_COLUMNS) -> Column:
        time, location, device = self.parts(columns).values()
        return time + location + device

    def distant_score(self, location: int, device: int) -> float:
        return (
            self.time.disagree
            + self.location.weight(location)
            + self.device.weight(device)
        )

    @property
    def time_band(self) -> Band:
        return Band(1, self.time_limit - 1)


COST = CostModel()
PROBABILISTIC = ProbabilisticModel()
CLASSIFIERS = (COST, PROBABILISTIC)

# Weights derived by hand from measured agreement rates, and the prior log2 odds of a match.
HAND_DERIVED = ProbabilisticModel(
    time=FieldWeights(6.17, -1.78),
    location=FieldWeights(3.55, -0.30),
    device=FieldWeights(2.27, -5.64),
)
HAND_DERIVED_PRIOR = -5.88
