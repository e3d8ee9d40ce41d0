"""Declarative table specifications for the retail source tables.

A :class:`TableSpec` states a source table's ordered columns and types, the
renames and required columns of its cleaned (silver) form, columns to drop
before deduplication, and how the silver table is partitioned.  Specs are
plain data: jobs turn them into a ``StructType`` for typed reads and into
Column expressions for cleaning, so no code is generated or evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    renames: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    partition_by: str | None = None

    def __post_init__(self) -> None:
        names = [c for c, _ in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: repeated column names {names}")
        for group, cols in (("renames", self.renames), ("required", self.required),
                            ("dropped", self.dropped)):
            unknown = [c for c in cols if c not in names]
            if unknown:
                raise ValueError(f"{self.name}: {group} names unknown columns {unknown}")
        if set(self.required) & set(self.dropped):
            raise ValueError(f"{self.name}: a required column cannot be dropped")

    @property
    def source_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        """Source schema, used to read landed text by position."""
        return T.StructType([T.StructField(c, T._parse_datatype_string(t), True)
                             for c, t in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def silver_columns(self) -> list[str]:
        return [self.renames.get(c, c) for c in self.source_columns if c not in self.dropped]


AISLES = TableSpec("aisles", (("aisle_id", "bigint"), ("aisle", "string")),
                   renames={"aisle": "aisle_name"}, required=("aisle",))
DEPARTMENTS = TableSpec("departments", (("department_id", "bigint"), ("department", "string")),
                        renames={"department": "department_name"}, required=("department",))
LOCATION_AREAS = TableSpec("location_areas", (("area_id", "bigint"), ("area", "string")),
                           renames={"area_id": "location_area_id", "area": "location_area_name"},
                           required=("area",))
STORE_TYPES = TableSpec("store_types", (("store_type_id", "bigint"), ("type", "string")),
                        renames={"type": "store_type_name"}, required=("type",))
SHOPPERS = TableSpec("shoppers", (("id", "bigint"), ("fullname", "string"),
                                  ("location_area_id", "bigint")),
                     renames={"id": "client_id", "fullname": "client_name"},
                     required=("fullname",))
# The earlier client cleaner removed the area column before deduplicating.
SHOPPERS_LEGACY = TableSpec("shoppers", SHOPPERS.columns, renames=SHOPPERS.renames,
                            required=SHOPPERS.required, dropped=("location_area_id",))
PRODUCTS = TableSpec("products", (("product_id", "bigint"), ("product_name", "string"),
                                  ("aisle_id", "bigint"), ("department_id", "bigint")),
                     required=("product_name",))
STORES = TableSpec("stores", (("store_id", "bigint"), ("location_area_id", "bigint"),
                              ("store_type_id", "bigint")))
ORDER_LINES = TableSpec("order_lines", (("order_id", "bigint"), ("product_id", "bigint"),
                                        ("client_id", "bigint"), ("store_id", "bigint"),
                                        ("quantity", "int"), ("order_date", "date")),
                        required=("order_id", "order_date", "quantity"),
                        partition_by="order_date")

# Lookup and master tables, landed in full every day.
SNAPSHOT_SPECS = (SHOPPERS, PRODUCTS, STORES, AISLES, DEPARTMENTS, LOCATION_AREAS, STORE_TYPES)
# Every retail source table, in the order reports list them.
RETAIL_SPECS = (ORDER_LINES,) + SNAPSHOT_SPECS
SPECS_BY_NAME = {s.name: s for s in RETAIL_SPECS}
