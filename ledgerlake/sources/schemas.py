"""Entity definitions of the banking lake.

Each entity has a key, business columns, and three replication columns that the
change-data-capture service appends to every raw row.  Silver tables add the
load columns ``updated_at`` and ``ref_pk``; gold tables keep business columns only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

INSERTED_AT = "_inserted_at"
UPDATED_AT = "_updated_at"
DELETED = "_deleted"
REPLICATION_FIELDS = (
    T.StructField(INSERTED_AT, T.TimestampType()),
    T.StructField(UPDATED_AT, T.TimestampType()),
    T.StructField(DELETED, T.BooleanType()),
)

LOAD_UPDATED_AT = "updated_at"
LOAD_REF_PK = "ref_pk"


@dataclass(frozen=True)
class Entity:
    """One replicated table: its names, key and business columns."""

    name: str  # gold table name, e.g. "accounts"
    key: str
    business: T.StructType
    source: str = "core"  # which operational database replicates it
    replica: str = field(default="")

    @property
    def replica_name(self) -> str:
        return self.replica or f"rep_{self.name}"

    @property
    def silver_name(self) -> str:
        return f"s_{self.name}"

    @property
    def business_columns(self) -> list[str]:
        return [f.name for f in self.business.fields]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(list(self.business.fields) + list(REPLICATION_FIELDS))

    @property
    def silver_schema(self) -> T.StructType:
        return T.StructType(
            list(self.business.fields)
            + [
                T.StructField(LOAD_UPDATED_AT, T.TimestampType()),
                T.StructField(LOAD_REF_PK, self.business[self.key].dataType),
            ]
        )

    @property
    def gold_schema(self) -> T.StructType:
        return self.business

    @property
    def state_schema(self) -> T.StructType:
        """Schema of a merged current-state table: business columns, update time, delete flag."""
        return T.StructType(list(self.business.fields) + [REPLICATION_FIELDS[1], REPLICATION_FIELDS[2]])

    @property
    def current_schema(self) -> T.StructType:
        """Schema of a current-state (one row per key) table."""
        return T.StructType(
            list(self.business.fields) + [T.StructField(LOAD_UPDATED_AT, T.TimestampType())]
        )


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


CUSTOMERS = Entity(
    "customers",
    "customer_id",
    _fields(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone_number", T.StringType()),
        ("address", T.StringType()),
        ("state", T.StringType()),
        ("creation_date", T.DateType()),
    ),
)

ACCOUNTS = Entity(
    "accounts",
    "account_id",
    _fields(
        ("account_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("account_type", T.StringType()),
        ("balance", T.DoubleType()),
        ("open_date", T.DateType()),
    ),
)

TRANSACTIONS = Entity(
    "transactions",
    "transaction_id",
    _fields(
        ("transaction_id", T.LongType()),
        ("account_id", T.LongType()),
        ("transaction_date", T.TimestampNTZType()),
        ("amount", T.DoubleType()),
        ("description", T.StringType()),
    ),
)

LOANS = Entity(
    "loans",
    "loan_id",
    _fields(
        ("loan_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("loan_amount", T.DoubleType()),
        ("interest_rate", T.DoubleType()),
        ("status", T.StringType()),
        ("start_date", T.DateType()),
    ),
)

CREDIT_CARDS = Entity(
    "credit_cards",
    "card_id",
    _fields(
        ("card_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("card_type", T.StringType()),
        ("credit_limit", T.LongType()),
        ("current_balance", T.DoubleType()),
    ),
)

CUSTOMER_INTERACTIONS = Entity(
    "customer_interactions",
    "interaction_id",
    _fields(
        ("interaction_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("interaction_date", T.TimestampNTZType()),
        ("channel", T.StringType()),
        ("notes", T.StringType()),
    ),
    source="contact_centre",
)

# Load order of the pipeline: parents before children.
ENTITIES: tuple[Entity, ...] = (
    CUSTOMERS,
    ACCOUNTS,
    TRANSACTIONS,
    LOANS,
    CREDIT_CARDS,
    CUSTOMER_INTERACTIONS,
)
BY_NAME = {e.name: e for e in ENTITIES}
