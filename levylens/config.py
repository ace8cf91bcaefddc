"""Jurisdiction rules shared by every operator, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Inclusive class-code ranges of commercial and industrial property.
COMMERCIAL_RANGES = (
    (401, 435), (490, 492), (496, 499), (500, 535), (590, 592), (597, 599),
    (700, 799), (800, 835), (891, 891), (892, 892), (897, 897), (899, 899),
)
INDUSTRIAL_RANGES = (
    (480, 489), (493, 493), (550, 589), (593, 593), (600, 699), (850, 890), (893, 893),
)


@dataclass(frozen=True)
class Rules:
    """Constants of the county's tax rules.

    incentive_range: classes carrying a reduced level of assessment.
    full_loa: the normal commercial level of assessment used to "restore" an
        incentive parcel.
    incentive_multiplier: ratio of the full to the incentive level (25% / 10%).
    pin_tif_from: first tax year published with parcel-level TIF shares.
    city_agency: the large city's agency, municipal although its minor type is null.
    panel_years: the years of a complete parcel history.
    """

    incentive_range: tuple[int, int] = (600, 899)
    residential_range: tuple[int, int] = (200, 399)
    class2_range: tuple[int, int] = (200, 299)
    cohort_range: tuple[int, int] = (400, 899)
    full_loa: float = 0.25
    incentive_multiplier: float = 2.5
    pin_tif_from: int = 2024
    city_agency: str = "020060000"
    first_year: int = 2006
    last_year: int = 2024
    default_year: int = 2023
    growth_base: int = 2011
    growth_end: int = 2022
    zero_bill_exemption_floor: float = 1000.0
    commercial: tuple = field(default=COMMERCIAL_RANGES)
    industrial: tuple = field(default=INDUSTRIAL_RANGES)

    @property
    def panel_span(self) -> int:
        return self.last_year - self.first_year + 1


RULES = Rules()
