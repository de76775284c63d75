"""Declarative contracts for the twelve plant tables.

One contract per table holds everything the jobs need to know about it: the
declared columns and types, which columns are required, string lengths,
keys, references and what a parent delete does to them, row rules, the
defaults applied to columns a feed lacks, and the cleaning fill rules. The
data-quality audit, the publisher, the cleaner and the delete job all read
these contracts; nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG, INT, STRING, DATE, TS = "bigint", "int", "string", "date", "timestamp_ntz"

# Name of the columns that record where a row sat in its input files.
INPUT_FILE, INPUT_ROW = "_input_file", "_input_row"


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None  # literal, "now" for load time, or None


@dataclass(frozen=True)
class Reference:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str  # "cascade", "set_null" or "block"


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)  # rule name -> SQL predicate
    computed: dict[str, str] = field(default_factory=dict)  # column -> SQL expression
    median_fill: tuple[str, ...] = ()
    zero_fill: tuple[str, ...] = ()
    text_fill: dict[str, str] = field(default_factory=dict)
    flags: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()  # columns whose values may hold line breaks

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} declares no column {name!r}")

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.type), True) for c in self.columns])


def spark_type(ddl: str) -> T.DataType:
    """Spark type of a declared column type such as ``decimal(14,3)``."""
    simple = {
        LONG: T.LongType(),
        INT: T.IntegerType(),
        STRING: T.StringType(),
        DATE: T.DateType(),
        TS: T.TimestampNTZType(),
        "double": T.DoubleType(),
    }
    if ddl in simple:
        return simple[ddl]
    precision, scale = ddl[len("decimal(") : -1].split(",")
    return T.DecimalType(int(precision), int(scale))


def _enum(*values: str) -> tuple[str, ...]:
    return tuple(values)


# Allowed values of the enumerated columns, as the plant declares them.
ITEM_CATEGORIES = _enum("RawMaterial", "Component", "SubAssembly", "FinishedGood", "Consumable")
PURCHASE_STATUSES = _enum(
    "Pending", "Approved", "Shipped", "PartiallyReceived", "Received", "Cancelled"
)
MACHINE_STATUSES = _enum("Operational", "Idle", "UnderMaintenance", "Decommissioned")
PRODUCTION_STATUSES = _enum("Scheduled", "InProgress", "Completed", "OnHold", "Cancelled")
PRIORITIES = _enum("Low", "Medium", "High", "Critical")
INSPECTION_TYPES = _enum("Incoming", "InProcess", "FinalInspection", "Audit")
INSPECTION_RESULTS = _enum("Pass", "Fail", "ReworkRequired")
MAINTENANCE_TYPES = _enum("Preventive", "Corrective", "Predictive", "Emergency")
MAINTENANCE_STATUSES = _enum("Scheduled", "InProgress", "Completed", "Cancelled")
SHIPMENT_STATUSES = _enum("Preparing", "InTransit", "Delivered", "Delayed", "Cancelled")

# Open-order status sets used by the reports.
OPEN_PRODUCTION = ("Scheduled", "InProgress", "OnHold")
OPEN_PURCHASE = ("Pending", "Approved", "Shipped", "PartiallyReceived")

_CONTACT_FILL = {
    "contact_person": "Unknown",
    "email": "unknown@unknown.com",
    "phone": "Unknown",
    "country": "Unknown",
    "address": "Unknown",
}


def _party(prefix: str) -> tuple[Col, ...]:
    return (
        Col(f"{prefix}_id", LONG, True),
        Col(f"{prefix}_code", STRING, True, 20),
        Col(f"{prefix}_name", STRING, True, 150),
        Col("contact_person", STRING, False, 100),
        Col("email", STRING, False, 150),
        Col("phone", STRING, False, 30),
        Col("country", STRING, False, 80),
        Col("address", STRING, False, 255),
    )


CUSTOMERS = Contract(
    name="customers",
    columns=_party("customer")
    + (Col("is_active", INT, True, default=1), Col("created_at", TS, True, default="now")),
    key=("customer_id",),
    unique=(("customer_code",), ("email",)),
    rules={"is_active_flag": "is_active IN (0, 1)"},
    text_fill=_CONTACT_FILL,
    flags=("is_active",),
)

SUPPLIERS = Contract(
    name="suppliers",
    columns=_party("supplier")
    + (
        Col("quality_rating", "decimal(3,2)"),
        Col("is_active", INT, True, default=1),
        Col("created_at", TS, True, default="now"),
    ),
    key=("supplier_id",),
    unique=(("supplier_code",),),
    rules={
        "quality_rating_range": "quality_rating BETWEEN 0 AND 5",
        "is_active_flag": "is_active IN (0, 1)",
    },
    median_fill=("quality_rating",),
    text_fill=_CONTACT_FILL,
    flags=("is_active",),
)

INVENTORY_ITEMS = Contract(
    name="inventory_items",
    columns=(
        Col("item_id", LONG, True),
        Col("item_code", STRING, True, 30),
        Col("item_name", STRING, True, 150),
        Col("item_category", STRING, True, 50),
        Col("unit_of_measure", STRING, True, 20),
        Col("quantity_on_hand", "decimal(14,3)", True, default=0),
        Col("reorder_level", "decimal(14,3)", True, default=0),
        Col("unit_cost", "decimal(14,2)", True, default=0),
        Col("primary_supplier_id", LONG),
        Col("warehouse_location", STRING, False, 100),
        Col("created_at", TS, True, default="now"),
    ),
    key=("item_id",),
    unique=(("item_code",),),
    references=(Reference(("primary_supplier_id",), "suppliers", ("supplier_id",), "set_null"),),
    allowed={"item_category": ITEM_CATEGORIES},
    rules={
        "quantity_on_hand_non_negative": "quantity_on_hand >= 0",
        "unit_cost_non_negative": "unit_cost >= 0",
    },
    median_fill=("unit_cost",),
    zero_fill=("quantity_on_hand", "reorder_level"),
    text_fill={"warehouse_location": "Unassigned"},
)

PURCHASE_ORDERS = Contract(
    name="purchase_orders",
    columns=(
        Col("purchase_order_id", LONG, True),
        Col("po_number", STRING, True, 30),
        Col("supplier_id", LONG, True),
        Col("order_date", DATE, True),
        Col("expected_delivery_date", DATE),
        Col("status", STRING, True, 20, default="Pending"),
        Col("total_amount", "decimal(16,2)", True, default=0),
        Col("created_at", TS, True, default="now"),
    ),
    key=("purchase_order_id",),
    unique=(("po_number",),),
    references=(Reference(("supplier_id",), "suppliers", ("supplier_id",), "block"),),
    allowed={"status": PURCHASE_STATUSES},
    rules={
        "total_amount_non_negative": "total_amount >= 0",
        "expected_after_order": "expected_delivery_date >= order_date",
    },
    zero_fill=("total_amount",),
    text_fill={"status": "Unknown"},
)

PURCHASE_ORDER_LINES = Contract(
    name="purchase_order_lines",
    columns=(
        Col("purchase_order_line_id", LONG, True),
        Col("purchase_order_id", LONG, True),
        Col("item_id", LONG, True),
        Col("quantity_ordered", "decimal(14,3)", True),
        Col("quantity_received", "decimal(14,3)", True, default=0),
        Col("unit_price", "decimal(14,2)", True),
        Col("line_total", "decimal(29,5)", True),
    ),
    key=("purchase_order_line_id",),
    unique=(("purchase_order_id", "item_id"),),
    references=(
        Reference(("purchase_order_id",), "purchase_orders", ("purchase_order_id",), "cascade"),
        Reference(("item_id",), "inventory_items", ("item_id",), "block"),
    ),
    rules={
        "quantity_ordered_positive": "quantity_ordered > 0",
        "quantity_received_non_negative": "quantity_received >= 0",
        "unit_price_non_negative": "unit_price >= 0",
    },
    computed={"line_total": "quantity_ordered * unit_price"},
    zero_fill=("quantity_ordered", "quantity_received", "unit_price"),
)

MACHINES = Contract(
    name="machines",
    columns=(
        Col("machine_id", LONG, True),
        Col("machine_code", STRING, True, 20),
        Col("machine_name", STRING, True, 100),
        Col("machine_type", STRING, True, 50),
        Col("manufacturer", STRING, False, 100),
        Col("installation_date", DATE),
        Col("status", STRING, True, 20, default="Operational"),
        Col("location", STRING, False, 100),
        Col("created_at", TS, True, default="now"),
    ),
    key=("machine_id",),
    unique=(("machine_code",),),
    allowed={"status": MACHINE_STATUSES},
    text_fill={"manufacturer": "Unknown", "status": "Unknown", "location": "Unassigned"},
)

PRODUCTION_ORDERS = Contract(
    name="production_orders",
    columns=(
        Col("production_order_id", LONG, True),
        Col("production_order_number", STRING, True, 30),
        Col("item_id", LONG, True),
        Col("customer_id", LONG),
        Col("planned_quantity", "decimal(14,3)", True),
        Col("actual_quantity", "decimal(14,3)", True, default=0),
        Col("scheduled_start_date", DATE, True),
        Col("scheduled_end_date", DATE, True),
        Col("status", STRING, True, 20, default="Scheduled"),
        Col("priority", STRING, True, 10, default="Medium"),
        Col("created_at", TS, True, default="now"),
    ),
    key=("production_order_id",),
    unique=(("production_order_number",),),
    references=(
        Reference(("item_id",), "inventory_items", ("item_id",), "block"),
        Reference(("customer_id",), "customers", ("customer_id",), "set_null"),
    ),
    allowed={"status": PRODUCTION_STATUSES, "priority": PRIORITIES},
    rules={
        "planned_quantity_positive": "planned_quantity > 0",
        "actual_quantity_non_negative": "actual_quantity >= 0",
        "end_after_start": "scheduled_end_date >= scheduled_start_date",
    },
    zero_fill=("planned_quantity", "actual_quantity"),
    text_fill={"status": "Unknown", "priority": "Medium"},
)

SENSOR_MEASURES = ("temperature", "vibration", "pressure", "rpm", "power_kw")

SENSOR_READINGS = Contract(
    name="sensor_readings",
    columns=(
        Col("reading_id", LONG, True),
        Col("machine_id", LONG, True),
        Col("reading_ts", TS, True, default="now"),
        Col("temperature", "decimal(8,3)"),
        Col("vibration", "decimal(8,3)"),
        Col("pressure", "decimal(8,3)"),
        Col("rpm", "decimal(10,2)"),
        Col("power_kw", "decimal(10,3)"),
        Col("is_anomaly", INT, True, default=0),
    ),
    key=("reading_id",),
    references=(Reference(("machine_id",), "machines", ("machine_id",), "cascade"),),
    rules={"is_anomaly_flag": "is_anomaly IN (0, 1)"},
    median_fill=SENSOR_MEASURES,
    flags=("is_anomaly",),
)

PRODUCTION_LOGS = Contract(
    name="production_logs",
    columns=(
        Col("production_log_id", LONG, True),
        Col("production_order_id", LONG, True),
        Col("machine_id", LONG, True),
        Col("operator_id", LONG, True),
        Col("log_date", DATE, True),
        Col("shift_start_time", TS, True),
        Col("shift_end_time", TS, True),
        Col("units_produced", "decimal(14,3)", True, default=0),
        Col("units_scrapped", "decimal(14,3)", True, default=0),
        Col("downtime_minutes", INT, True, default=0),
        Col("notes", STRING, False, 500),
    ),
    key=("production_log_id",),
    references=(
        Reference(("production_order_id",), "production_orders", ("production_order_id",), "cascade"),
        Reference(("machine_id",), "machines", ("machine_id",), "block"),
    ),
    rules={
        "units_produced_non_negative": "units_produced >= 0",
        "units_scrapped_non_negative": "units_scrapped >= 0",
        "downtime_non_negative": "downtime_minutes >= 0",
        "shift_end_after_start": "shift_end_time > shift_start_time",
    },
    zero_fill=("units_produced", "units_scrapped", "downtime_minutes"),
    text_fill={"notes": "None"},
    free_text=("notes",),
)

QUALITY_INSPECTIONS = Contract(
    name="quality_inspections",
    columns=(
        Col("inspection_id", LONG, True),
        Col("production_order_id", LONG, True),
        Col("inspector_operator_id", LONG, True),
        Col("inspection_ts", TS, True, default="now"),
        Col("inspection_type", STRING, True, 30),
        Col("result", STRING, True, 20),
        Col("defect_category", STRING, False, 100),
        Col("defect_count", INT, True, default=0),
        Col("remarks", STRING, False, 500),
    ),
    key=("inspection_id",),
    references=(
        Reference(("production_order_id",), "production_orders", ("production_order_id",), "cascade"),
    ),
    allowed={"inspection_type": INSPECTION_TYPES, "result": INSPECTION_RESULTS},
    rules={"defect_count_non_negative": "defect_count >= 0"},
    zero_fill=("defect_count",),
    text_fill={"defect_category": "None", "remarks": "None", "result": "Unknown"},
)

MAINTENANCE_LOGS = Contract(
    name="maintenance_logs",
    columns=(
        Col("maintenance_log_id", LONG, True),
        Col("machine_id", LONG, True),
        Col("operator_id", LONG),
        Col("maintenance_type", STRING, True, 20),
        Col("start_time", TS, True),
        Col("end_time", TS),
        Col("description_of_work", STRING, False, 500),
        Col("cost", "decimal(12,2)", True, default=0),
        Col("status", STRING, True, 20, default="Scheduled"),
    ),
    key=("maintenance_log_id",),
    references=(Reference(("machine_id",), "machines", ("machine_id",), "cascade"),),
    allowed={"maintenance_type": MAINTENANCE_TYPES, "status": MAINTENANCE_STATUSES},
    rules={"cost_non_negative": "cost >= 0", "end_after_start": "end_time >= start_time"},
    zero_fill=("cost",),
    text_fill={"description_of_work": "None", "status": "Unknown"},
)

SHIPMENTS = Contract(
    name="shipments",
    columns=(
        Col("shipment_id", LONG, True),
        Col("shipment_number", STRING, True, 30),
        Col("production_order_id", LONG, True),
        Col("customer_id", LONG, True),
        Col("shipped_quantity", "decimal(14,3)", True),
        Col("shipment_date", DATE, True),
        Col("estimated_arrival_date", DATE),
        Col("actual_arrival_date", DATE),
        Col("carrier", STRING, False, 100),
        Col("tracking_number", STRING, False, 60),
        Col("status", STRING, True, 20, default="Preparing"),
    ),
    key=("shipment_id",),
    unique=(("shipment_number",),),
    references=(
        Reference(("production_order_id",), "production_orders", ("production_order_id",), "block"),
        Reference(("customer_id",), "customers", ("customer_id",), "block"),
    ),
    allowed={"status": SHIPMENT_STATUSES},
    rules={
        "shipped_quantity_positive": "shipped_quantity > 0",
        "estimate_after_shipment": "estimated_arrival_date >= shipment_date",
    },
    zero_fill=("shipped_quantity",),
    text_fill={"carrier": "Unknown", "tracking_number": "Unknown", "status": "Unknown"},
)

# Parents come before their children: this is the load order.
CONTRACTS: dict[str, Contract] = {
    c.name: c
    for c in (
        CUSTOMERS,
        SUPPLIERS,
        MACHINES,
        INVENTORY_ITEMS,
        PURCHASE_ORDERS,
        PURCHASE_ORDER_LINES,
        PRODUCTION_ORDERS,
        SENSOR_READINGS,
        PRODUCTION_LOGS,
        QUALITY_INSPECTIONS,
        MAINTENANCE_LOGS,
        SHIPMENTS,
    )
}
LOAD_ORDER: tuple[str, ...] = tuple(CONTRACTS)

# The roster is a feed of its own; the plant does not serve it as a table.
OPERATORS = Contract(
    name="operators",
    columns=(
        Col("operator_id", LONG, True),
        Col("employee_code", STRING),
        Col("full_name", STRING),
        Col("shift", STRING),
        Col("certification", STRING),
        Col("hire_date", DATE),
        Col("is_active", INT),
        Col("created_at", TS),
    ),
    key=("operator_id",),
)
FEEDS: dict[str, Contract] = CONTRACTS | {OPERATORS.name: OPERATORS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, with_input_order: bool = False
) -> DataFrame:
    """Read one plant table from ``<data_dir>/<name>.parquet``.

    With ``with_input_order`` the result carries ``_input_file`` and
    ``_input_row`` taken from the Parquet scan, so that "first row in input
    order" rules do not depend on how Spark splits or shuffles the files.
    """
    contract = FEEDS[name]
    stored = T.StructType([f for f in contract.schema().fields if f.name not in contract.computed])
    # The declared schema spares Spark from opening file footers to infer one.
    df = spark.read.schema(stored).parquet(table_path(data_dir, name))
    if with_input_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(INPUT_FILE),
            F.col("_metadata.row_index").alias(INPUT_ROW),
        )
    return df


def input_order_columns() -> list[Column]:
    return [F.col(INPUT_FILE).asc(), F.col(INPUT_ROW).asc()]


class PlantTables:
    """Lazy accessor for the plant tables of one folder: ``tables.machines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in CONTRACTS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str, **kwargs) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, **kwargs)
