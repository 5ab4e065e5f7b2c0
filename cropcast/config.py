"""Domain constants. Every threshold is a parameter default somewhere else."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Domain:
    # Crop-season months: September to March.
    season_months: tuple[int, ...] = (9, 10, 11, 12, 1, 2, 3)
    # A season starts in this month; April to August belong to the season just ended.
    season_start_month: int = 9
    # Two-digit season years at or above this pivot mean 19xx, below it 20xx.
    century_pivot: int = 70
    # One bag (saca) of soybean weighs 60 kg.
    bag_kg: float = 60.0
    # Base temperature of growing degree days (deg C).
    gdd_base: float = 10.0
    # Heat-stress day: tmax above this (deg C).
    hot_tmax: float = 34.0
    # Dry day: rain below this (mm).
    dry_rain: float = 1.0
    # Reproductive drought: 60-row rain below this (mm).
    drought_rain_60: float = 150.0
    # Optimal mean temperature for the deviation feature (deg C).
    optimum_tmean: float = 24.0
    # Crop coefficient turning reference ET into crop ET.
    kc: float = 0.8
    # Soil water capacity: 50 cm roots * 1.3 mm/cm * 12.
    reserve_cap: float = 50 * 1.3 * 12
    # Rolling window sizes, in rows.
    window_sizes: tuple[int, ...] = (30, 60, 90)
    stress_window: int = 30
    # Held-out test season.
    test_season: str = "23/24"
    # Tabular models drop harvests below this yield (bags per hectare).
    low_yield_floor: float = 10.0
    # Marker line that opens a results summary in run logs.
    summary_marker: str = "--- RESUMO FINAL DOS RESULTADOS ---"
    seed: int = 42
    extra: dict = field(default_factory=dict)


DOMAIN = Domain()

# Panel measures averaged by the rollups, in output order.
WEATHER_MEANS = ("altitude", "tmax", "tmin", "tmean", "rh", "wind", "radiation")
MEASURES = ("tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain", "ndvi")

# Model features of the monthly and season tables, in model order.
MODEL_FEATURES = (
    "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain", "ndvi",
    "gdd", "vpd", "ndvi_x_radiation", "ndvi_sq", "tmean_sq",
    "temp_deviation_sq", "prev_rain_sum", "prev_ndvi",
)

# Model features of the daily sequences, in model order.
DAILY_SEQUENCE_FEATURES = (
    "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain", "ndvi",
    "gdd", "vpd", "hot_30", "dry_30", "rain_30", "rain_60", "rain_90",
    "gdd_30", "gdd_60", "gdd_90", "ndvi_x_radiation", "ndvi_x_rain_90",
    "ndvi_x_gdd_90", "ndvi_sq", "tmean_sq", "temp_deviation_sq",
    "prev_rain_sum", "prev_ndvi",
)

# Columns correlated against yield for the monthly heatmap, in order.
CORRELATION_COLUMNS = (
    "yield_sc_ha", "tmax", "tmin", "tmean", "rh", "wind", "radiation",
    "rain", "ndvi", "gdd", "vpd", "prev_rain_sum", "prev_ndvi",
)
