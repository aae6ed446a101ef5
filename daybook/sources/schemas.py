"""Required columns and types for each input table."""

from collections.abc import Mapping
from dataclasses import dataclass

USER_KEY = ("region", "user_id")
VERSION_KEY = (*USER_KEY, "version")
TIMESTAMP_COLUMNS = ("created_at", "updated_at")

# User-editable profile attributes. Every version holds a full snapshot of them.
ATTRIBUTES = {
    "profession": "string",
    "exam_id": "bigint",
    "preclinical_exam_id": "bigint",
    "graduation_year": "bigint",
    "profession_country_id": "string",
    "aspired_speciality_id": "bigint",
    "occupation_id": "bigint",
    "study_objective_id": "bigint",
    "stage": "string",
    "occupation_text": "string",
}

VERSION_COLUMNS = {
    "region": "string",
    "user_id": "bigint",
    "version": "bigint",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    **ATTRIBUTES,
}


@dataclass(frozen=True)
class TableSchema:
    """A table's column types by name and its non-nullable key columns."""

    columns: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _regional_lookup_schema(*string_columns: str) -> TableSchema:
    columns = {
        "region": "string",
        "id": "bigint",
        **dict.fromkeys(string_columns, "string"),
    }
    return TableSchema(columns, ("region", "id"))


SCHEMAS = {
    "profile_versions": TableSchema(VERSION_COLUMNS, VERSION_KEY),
    "profile_feed": TableSchema(
        {"delivery_id": "bigint", "received_at": "timestamp_ntz", **VERSION_COLUMNS},
        ("delivery_id",),
    ),
    "user_accounts": _regional_lookup_schema(),
    "specialities": _regional_lookup_schema("name", "speciality_group"),
    "occupations": _regional_lookup_schema("name", "label"),
    "study_objectives": _regional_lookup_schema("label"),
    "exams": _regional_lookup_schema("year", "month", "day"),
    "events": TableSchema(
        {
            "event_id": "bigint",
            "ts": "timestamp_ntz",
            "user_id": "bigint",
            "event_type": "string",
        },
        ("event_id",),
    ),
    "orders": TableSchema(
        {
            "o_orderkey": "bigint",
            "o_custkey": "bigint",
            "o_orderdate": "timestamp_ntz",
            "o_orderpriority": "string",
        },
        ("o_orderkey",),
    ),
    "lineitem": TableSchema(
        {"l_orderkey": "bigint", "l_shipdate": "timestamp_ntz"}, ("l_orderkey",)
    ),
}

# Tables whose changes are not captured in the version log. Each may also have an earlier snapshot.
REFERENCE_TABLES = (
    "user_accounts",
    "specialities",
    "occupations",
    "study_objectives",
    "exams",
)
EARLIER_PREFIX = "earlier_"
SCHEMAS |= {f"{EARLIER_PREFIX}{name}": SCHEMAS[name] for name in REFERENCE_TABLES}
