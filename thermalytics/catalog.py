"""The sensor catalog: header names, field names and the columns we keep.

Sensor logs and broker messages name a reading by its header text (``GPU
Temperature``); the point store uses a generic field name derived from it
(``gpu_temperature``), and the live loader used a curated alias for 16 sensors.
The stored ``sensor_catalog`` table carries the same mapping; the constants here
are the ones the operators need without reading it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 sensor headers in message and full-log order, with the name the
# original live loader gave to 16 of them (None where it skipped the sensor).
SENSORS: list[tuple[str, str | None]] = [
    ("GPU Clock", "gpu_clock"),
    ("Memory Clock", "memory_clock"),
    ("GPU Temperature", "gpu_temperature"),
    ("Hot Spot", "hot_spot_temperature"),
    ("Memory Temperature", "memory_temperature"),
    ("Fan 1 Speed (%)", "fan1_speed_percent"),
    ("Fan 1 Speed (RPM)", None),
    ("Fan 2 Speed (%)", "fan2_speed_percent"),
    ("Fan 2 Speed (RPM)", None),
    ("Memory Used", "gpu_memory_used"),
    ("GPU Load", "gpu_load"),
    ("Memory Controller Load", "memory_controller_load"),
    ("Video Engine Load", None),
    ("Bus Interface Load", None),
    ("Board Power Draw", "board_power_draw"),
    ("GPU Chip Power Draw", "gpu_chip_power_draw"),
    ("MVDDC Power Draw", None),
    ("PWR_SRC Power Draw", None),
    ("PWR_SRC Voltage", None),
    ("PCIe Slot Power", None),
    ("PCIe Slot Voltage", None),
    ("8-Pin #1 Power", None),
    ("8-Pin #1 Voltage", None),
    ("8-Pin #2 Power", None),
    ("8-Pin #2 Voltage", None),
    ("8-Pin #3 Power", None),
    ("8-Pin #3 Voltage", None),
    ("Power Consumption (%)", "power_consumption_percent"),
    ("PerfCap Reason", None),
    ("GPU Voltage", "gpu_voltage"),
    ("CPU Temperature", "cpu_temperature"),
    ("System Memory Used", "system_memory_used"),
]

HEADER_NAMES: list[str] = [h for h, _ in SENSORS]

# The nine readings a wide sample keeps, as column name -> header name.
READINGS: dict[str, str] = {
    "gpu_temperature": "GPU Temperature",
    "cpu_temperature": "CPU Temperature",
    "hot_spot": "Hot Spot",
    "gpu_load": "GPU Load",
    "board_power_draw": "Board Power Draw",
    "memory_used": "Memory Used",
    "system_memory_used": "System Memory Used",
    "gpu_clock": "GPU Clock",
    "memory_clock": "Memory Clock",
}
READING_COLUMNS: list[str] = list(READINGS)

# The readings the flagged history table keeps (no hot spot).
HISTORY_READINGS: list[str] = [c for c in READING_COLUMNS if c != "hot_spot"]

DATE_HEADER = "Date"


def generic_name(header: str) -> str:
    """Generic point-field name of a header: lower case, spaces to '_',
    '(' ')' '#' deleted, '%' to 'pct'; hyphens stay."""
    out = header.replace(" ", "_")
    for ch in "()#":
        out = out.replace(ch, "")
    return out.replace("%", "pct").lower()


def generic_name_col(header: Column) -> Column:
    """Column form of :func:`generic_name`."""
    out = F.translate(header, " ", "_")
    out = F.translate(out, "()#", "")
    return F.lower(F.replace(out, F.lit("%"), F.lit("pct")))


CURATED_TO_GENERIC: dict[str, str] = {
    curated: generic_name(header) for header, curated in SENSORS if curated
}
