"""Source schemas, table schemas and documented values for the two feeds."""

from dataclasses import dataclass

# Statuses and customer segments defined by the feed format.
UP = "UP"
DOWN = "DOWN"
BUSINESS = "BUSINESS"
RESIDENTIAL = "RESIDENTIAL"

# Maps source field names to table column names where they differ.
TABLE_NAMES = {"customer_segment": "segment"}


@dataclass(frozen=True)
class Feed:
    """A feed definition: name, record type and string fields in file order (`time` first)."""

    name: str
    statement: str
    fields: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """Column names of the typed table."""
        return [TABLE_NAMES.get(field, field) for field in self.fields]

    @property
    def wire_schema(self) -> str:
        """Schema of a CSV file. All fields are strings, so malformed values cannot fail a load."""
        return ", ".join(f"{field} string" for field in self.fields)

    @property
    def recorded_schema(self) -> str:
        """Schema of recorded events: the source fields plus the arrival timestamp."""
        return f"{self.wire_schema}, arrived_at timestamp"

    @property
    def table_schema(self) -> str:
        """Schema of the typed table."""
        return ", ".join(
            ["time timestamp", *(f"{name} string" for name in self.columns[1:])]
        )

    @property
    def stored_schema(self) -> str:
        """Schema of ingested events: the typed columns plus the arrival timestamp."""
        return f"{self.table_schema}, arrived_at timestamp"


MONITORING = Feed("monitoring", "status", ("time", "service_id", "status"))
PROVISIONING = Feed(
    "provisioning",
    "assignment",
    ("time", "service_id", "customer_id", "customer_segment"),
)
BOTH_FEEDS = (MONITORING, PROVISIONING)
