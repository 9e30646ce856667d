"""Column names, flag rules and model hyperparameters. Override any of them with ``dataclasses.replace``."""

from __future__ import annotations

from dataclasses import dataclass

from tallycast.functions.text import UNKNOWN, normalize_name

LOCATION = "location_name"
TARGET = "incident_count"

# Approximate relative year-over-year drift in a location's underlying incident rate, excluding random noise.
LEVEL_DRIFT = 0.25


@dataclass(frozen=True)
class FlagRule:
    """Derives a 0/1 flag from an optional text column.

    The flag is 1 if the value contains ``phrase`` and is not in ``negatives``. Text is compared
    exactly. If the log lacks the column, the flag is 0 for all rows.
    """

    column: str
    negatives: tuple[str, ...] = (UNKNOWN,)
    phrase: str = ""

    def __post_init__(self):
        object.__setattr__(self, "column", normalize_name(self.column))


@dataclass(frozen=True)
class LogLayout:
    """Column mapping for an event log: the entity, the date and the source columns of the three flags.

    Names are normalised in the same way as the log's columns, so ``Site Name`` and ``site_name`` are equivalent.
    """

    entity: str = LOCATION
    date: str = "g_date"
    injury: FlagRule = FlagRule("injury_type_name")
    damage: FlagRule = FlagRule("vehicle_damage_name", negatives=(UNKNOWN, "No"))
    collision: FlagRule = FlagRule(
        "vehicle_collision_type_name", phrase="Contact with moving vehicle"
    )

    def __post_init__(self):
        object.__setattr__(self, "entity", normalize_name(self.entity))
        object.__setattr__(self, "date", normalize_name(self.date))

    @property
    def flags(self) -> dict[str, FlagRule]:
        """Mapping from flag column name to its rule."""
        return {
            "has_injury": self.injury,
            "has_vehicle_damage": self.damage,
            "is_collision": self.collision,
        }

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (self.date, self.entity)

    @property
    def expected_columns(self) -> tuple[str, ...]:
        """The required columns, followed by the optional ones."""
        return (*self.required_columns, *(rule.column for rule in self.flags.values()))


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-error gradient boosting.

    The defaults use shallow trees and a low learning rate because yearly panels are short.
    ``bulk_bins`` is the number of quantile bins per feature. Long-tailed features get additional tail bins,
    each ``tail_growth`` times as wide as the previous one.
    """

    trees: int = 150
    max_depth: int = 3
    learning_rate: float = 0.03
    subsample: float = 0.8
    min_leaf_rows: int = 4
    seed: int = 42
    bulk_bins: int = 256
    tail_growth: float = 1.25


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for each of the two forests used to rank features.

    Binning works as in ``BoostingSettings``. ``histogram_mb`` is the per-task memory budget for split statistics;
    a larger budget means fewer passes over the data.
    """

    trees: int = 200
    max_depth: int = 10
    seed: int = 42
    bulk_bins: int = 32
    tail_growth: float = 2.0
    histogram_mb: int = 256


INCIDENT_LOG = LogLayout()
DEFAULT_BOOSTING_SETTINGS = BoostingSettings()
DEFAULT_FOREST_SETTINGS = ForestSettings()
SELECTED_FEATURE_COUNT = 20
