"""The modality spec: packet fields, warehouse names, valid ranges and flag codes.

Every validation, flag and unpivot expression in the package is generated
from this one table, so adding a modality is a change here only.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Modality:
    field: str      # key in the packet JSON
    name: str       # column and modality name in every stored table
    low: float      # inclusive lower bound of the valid range
    high: float     # inclusive upper bound of the valid range
    feature: bool   # used by the risk model


# Packet field, stored name, inclusive physiological range, model feature.
MODALITIES: tuple[Modality, ...] = (
    Modality("heart_rate", "hr", 0.0, 350.0, True),
    Modality("body_temperature", "temp", 25.0, 45.0, True),
    Modality("spO2", "SpO2", 0.0, 100.0, True),
    Modality("battery_level", "battery", 0.0, 100.0, False),
)

MODALITY_NAMES = tuple(m.name for m in MODALITIES)
FEATURES = tuple(m.name for m in MODALITIES if m.feature)

# The six keys read from a packet; any other key is ignored.
PACKET_FIELDS = ("sensor_id", "event_timestamp") + tuple(m.field for m in MODALITIES)

# Timestamp flags.
TS_INV = "TS_INV"   # missing or unparseable sample time
TS_IMP = "TS_IMP"   # sample time in the future or out of order
TS_FLAGS = (TS_INV, TS_IMP)

# Measurement statuses; the flag name is "<modality>_<status>".
OK, INV, NAN = "OK", "INV", "NAN"

# Warehouse quality codes, checked in this order, first match wins.
CODE_VALID = 0
CODE_OUT_OF_RANGE = 1
CODE_MISSING = 2
CODE_BAD_TS = 3
CODE_IMPOSSIBLE_TS = 4

# Placeholder sample time for anything unparseable, and the storage date of
# readings whose time is flagged, so wild clocks cannot create partitions.
EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
PLACEHOLDER_DATE = _dt.date(1970, 1, 1)


def all_flag_names() -> tuple[str, ...]:
    """Every flag ingest can emit, in list order."""
    names = list(TS_FLAGS)
    for m in MODALITIES:
        names += [f"{m.name}_{INV}", f"{m.name}_{NAN}"]
    return tuple(names)
