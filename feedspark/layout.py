"""Declarative fixed-width feed layouts.

A feed interleaves record types in one text file. Every line carries a key and a
record code at fixed character positions; the fields that follow depend on the
code. A layout is plain data, so a new record type or a new feed is a new
``FeedLayout`` value, not new parsing code.

Positions are 0-based, half-open character slices ``[start:end)``, counted in
characters (code points), not bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field kinds:
#   text  - slice stripped of Unicode whitespace; '' when blank or cut off
#   flag  - 1 when the stripped slice is exactly 'X', else 0
#   price - stripped slice of ASCII digits as an integer over 10**decimals, else null
#   raw   - slice exactly as it stands (no stripping)
KINDS = ("text", "flag", "price", "raw")

SPARK_TYPES = {"text": "string", "flag": "int", "price": "double", "raw": "string"}


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int
    kind: str = "text"
    decimals: int = 5

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown field kind {self.kind!r}")
        if not 0 <= self.start < self.end:
            raise ValueError(f"bad slice [{self.start}:{self.end}] for {self.name}")

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class RecordType:
    code: str
    fields: tuple[Field, ...]

    @property
    def tag(self) -> str:
        """A column-name-safe lower-case tag for the record type."""
        return self.code.lower()


@dataclass(frozen=True)
class FeedLayout:
    key_name: str
    key_slice: tuple[int, int]
    code_slice: tuple[int, int]
    records: tuple[RecordType, ...]

    @property
    def codes(self) -> list[str]:
        return [r.code for r in self.records]

    def record(self, code: str) -> RecordType:
        for r in self.records:
            if r.code == code:
                return r
        raise KeyError(code)

    def wide_columns(self) -> list[tuple[str, str]]:
        """Key plus every field, in record order: the wide table's schema."""
        cols = [(self.key_name, "string")]
        for r in self.records:
            cols.extend((f.name, f.spark_type) for f in r.fields)
        return cols

    def wide_names(self) -> list[str]:
        return [n for n, _ in self.wide_columns()]

    def wide_ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.wide_columns())


# The M25 drug-catalogue feed: key = NDC [0:11], record code [12:15], and six
# record types. Names, slices and conversions must match the feed specification.
M25 = FeedLayout(
    key_name="NDC",
    key_slice=(0, 11),
    code_slice=(12, 15),
    records=(
        RecordType("A1", (
            Field("IsMaintenanceDrug", 68, 69, "flag"),
            Field("RouteOfAdmin", 71, 73, "text"),
        )),
        RecordType("G1", (
            Field("GPICode", 16, 30, "text"),
            Field("GPIGenericName", 35, 95, "text"),
        )),
        RecordType("J1", (
            Field("NDCName", 56, 81, "text"),
        )),
        RecordType("P01", (
            Field("GenericIngredientName", 50, 90, "text"),
        )),
        RecordType("Q01", (
            Field("WACUnitPrice", 27, 40, "price"),
            Field("WACEffectiveDate", 40, 48, "raw"),
        )),
        RecordType("R01", (
            Field("AWPUnitPrice", 27, 40, "price"),
            Field("IsAWP", 16, 17, "flag"),
            Field("AWPEffectiveDate", 40, 48, "raw"),
        )),
    ),
)

# Column order of the snapshot CSV: the wide table plus the load date and row id.
SNAPSHOT_COLUMNS = M25.wide_names() + ["datetime", "id"]
