"""Scoring parameters.

``Policy()`` applies the scoring formulas to every row read. ``Policy.compat()``
reproduces the original single-machine run: it read only the first 1,000 rows of
each dataset, divided missing cells by the declared row count, compared rows by
their values joined with ``_`` and did not clamp scores.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Update-cadence labels (lower-cased) and the age in days up to which a dataset
# still counts as fresh. Any other label, or none, gets DEFAULT_CADENCE_DAYS.
CADENCE_DAYS = {
    "anual": 365,
    "trienio": 1095,
    "semestral": 180,
    "trimestral": 90,
    "semanal": 8,
    "mensual": 30,
}
DEFAULT_CADENCE_DAYS = 365

# Number of raw metadata fields an asset listing is expected to fill.
EXPECTED_FIELDS = 61

# Eligibility: exact labels an asset must carry to be scored.
ELIGIBLE_AUDIENCE = "public"
ELIGIBLE_APPROVAL = "approved"
ELIGIBLE_TYPE = "dataset"

# Audit messages.
MSG_PROCESSED = "procesado"
MSG_FETCH_FAILED = "fetch failed"
MSG_NOT_FETCHED = "not fetched"
AUDIT_SEED = ("inicio", "procesado")

# Page size of the portal's row API.
PAGE_SIZE = 1000


@dataclass(frozen=True)
class Policy:
    """Parameters of one scoring run."""

    min_rows: int = 50                # declared rows below this score completeness 0
    max_rows: int = 1_000_000         # declared rows must be below this to be eligible
    expected_fields: int = EXPECTED_FIELDS
    default_days: int = DEFAULT_CADENCE_DAYS
    sample_rows: int | None = None    # None reads every record
    declared_denominator: bool = False  # divide missing cells by declared rows (compat)
    underscore_key: bool = False      # compare rows by values joined with '_' (compat)
    clamp: bool = True                # keep scores inside 0-10
    fingerprint: bool = False         # group records by a content digest (smaller shuffle)

    @classmethod
    def compat(cls) -> "Policy":
        return cls(sample_rows=1000, declared_denominator=True,
                   underscore_key=True, clamp=False)

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)
