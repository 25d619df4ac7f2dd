"""Lookup data that defines results: tyre compounds and the circuit list.

The values here decide what the enrichment outputs, so they are
kept together, in plain text, exactly as the published table must show them.
Callers may pass replacements to the functions that use them.
"""

from __future__ import annotations

# Tyre compound spellings accepted from the timing feed and their normalised
# names. The lookup is exact: any other spelling normalises to "unknown".
COMPOUNDS: dict[str, str] = {
    "SOFT": "soft",
    "MEDIUM": "medium",
    "HARD": "hard",
    "INTERMEDIATE": "intermediate",
    "WET": "wet",
    "UNKNOWN": "unknown",
}

UNKNOWN_COMPOUND = "unknown"

# Circuit list: event name, track id, pit-lane time loss in seconds, track
# length in km. The event name maps to the track id by exact lookup.
CIRCUITS: list[tuple[str, str, int, float]] = [
    ("Bahrain Grand Prix", "bahrain", 22, 5.412),
    ("Saudi Arabian Grand Prix", "saudi_arabia", 24, 6.174),
    ("Australian Grand Prix", "australia", 23, 5.278),
    ("Japanese Grand Prix", "japan", 19, 5.807),
    ("Chinese Grand Prix", "china", 22, 5.451),
    ("Miami Grand Prix", "miami", 18, 5.410),
    ("Monaco Grand Prix", "monaco", 16, 3.337),
    ("Spanish Grand Prix", "spain", 21, 4.655),
    ("Canadian Grand Prix", "canada", 15, 4.361),
    ("Austrian Grand Prix", "austria", 18, 4.318),
    ("British Grand Prix", "great_britain", 20, 5.891),
    ("Hungarian Grand Prix", "hungary", 19, 4.381),
    ("Belgian Grand Prix", "belgium", 17, 7.004),
    ("Dutch Grand Prix", "netherlands", 20, 4.259),
    ("Italian Grand Prix", "italy", 19, 5.793),
    ("Singapore Grand Prix", "singapore", 22, 5.063),
    ("United States Grand Prix", "united_states", 20, 5.513),
    ("Mexican Grand Prix", "mexico", 18, 4.304),
    ("Brazilian Grand Prix", "brazil", 19, 4.309),
    ("Las Vegas Grand Prix", "las_vegas", 14, 6.120),
    ("Qatar Grand Prix", "qatar", 18, 5.419),
    ("Abu Dhabi Grand Prix", "abu_dhabi", 20, 5.554),
]

# Circuit details used for a track that is not in the list.
DEFAULT_PIT_LOSS = 20
DEFAULT_TRACK_LENGTH_KM = 5.0

# Plausible lap time window in seconds, both ends excluded.
MIN_LAP_SECONDS = 30.0
MAX_LAP_SECONDS = 300.0

# Fuel model: start load and burn per lap in kg, and the floor of the estimate.
START_FUEL_KG = 100.0
BURN_PER_LAP_KG = 2.0
MIN_FUEL_KG = 10.0

# Lap flags: a lap is a safety-car lap above this factor of its centred
# five-lap median, and an outlier above this factor of the driver's median.
SAFETY_CAR_FACTOR = 1.2
OUTLIER_FACTOR = 2.0
MIN_LAPS_FOR_FLAGS = 5

# Event formats as the calendar publishes them.
CONVENTIONAL_FORMAT = "conventional"
CANONICAL_FORMATS = ("conventional", "sprint", "sprint_shootout", "sprint_qualifying", "testing")

RACE_SESSION = "R"
DEFAULT_SEASONS = (2023, 2024)


def track_names() -> dict[str, str]:
    """Event name to track id, for the exact part of the track lookup."""
    return {name: track for name, track, _, _ in CIRCUITS}


def circuit_rows() -> list[tuple[str, int, float]]:
    """The circuits dimension: track id, pit loss, track length."""
    return [(track, pit, length) for _, track, pit, length in CIRCUITS]
