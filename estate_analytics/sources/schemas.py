"""Declared schemas of the domain tables, and the rules attached to their columns.

Every table is read with one of these schemas; nothing is inferred. Keys are
lower-case UUID strings, money is decimal(15,2), areas decimal(10,2), times
are UTC instants and ``seq`` orders the writes (larger is later).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
L = T.LongType()
I = T.IntegerType()
SH = T.ShortType()
D = T.DateType()
MONEY = T.DecimalType(15, 2)
AREA = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(("id", S), ("name", S), ("code", S), ("address", S), ("logo_url", S),
                         ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "users": _schema(("id", S), ("company_id", S), ("name", S), ("email", S), ("phone", S),
                     ("role", S), ("status", S), ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "projects": _schema(("id", S), ("company_id", S), ("name", S), ("location", S),
                        ("description", S), ("status", S), ("created_by", S),
                        ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "clusters": _schema(("id", S), ("project_id", S), ("name", S), ("planned_units", I),
                        ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "units": _schema(("id", S), ("cluster_id", S), ("unit_number", S), ("house_type", S),
                     ("land_area", AREA), ("building_area", AREA), ("build_status", S),
                     ("progress_pct", SH), ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "assignments": _schema(("id", S), ("user_id", S), ("unit_id", S), ("purchased_on", D),
                           ("status", S), ("payment_method", S), ("price", MONEY),
                           ("paid_total", MONEY), ("term_months", I), ("mortgage_note", S),
                           ("created_by", S), ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "payments": _schema(("id", S), ("assignment_id", S), ("amount", MONEY), ("paid_on", D),
                        ("note", S), ("created_by", S), ("created_at", TS), ("seq", L)),
    "progress": _schema(("id", S), ("unit_id", S), ("stage", S), ("progress_pct", SH),
                        ("reported_on", D), ("note", S), ("created_by", S),
                        ("created_at", TS), ("updated_at", TS), ("seq", L)),
    "media": _schema(("id", S), ("unit_id", S), ("progress_id", S), ("kind", S), ("url", S),
                     ("storage_key", S), ("file_name", S), ("size_bytes", L), ("created_by", S),
                     ("created_at", TS), ("seq", L)),
    "change_requests": _schema(("request_id", S), ("batch_id", S), ("seq", L), ("entity", S),
                               ("op", S), ("target_id", S), ("actor_id", S), ("body", S),
                               ("submitted_at", TS)),
    "api_requests": _schema(("request_id", S), ("ts", TS), ("client_ip", S), ("user_id", S),
                            ("method", S), ("path", S), ("status", SH), ("latency_ms", I),
                            ("bytes_out", L)),
}

#: The nine tables that change requests may address.
ENTITIES = ("companies", "users", "projects", "clusters", "units", "assignments",
            "payments", "progress", "media")

#: Columns managed by the library itself; a request body may not set them.
MANAGED_COLUMNS = ("id", "seq", "created_at", "updated_at")


def writable_columns(entity: str) -> list[str]:
    """Columns of ``entity`` that a request body may set."""
    return [f.name for f in SCHEMAS[entity].fields if f.name not in MANAGED_COLUMNS]


#: Allowed values of the enumerated columns (table -> column -> values).
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "users": {"role": ("super_admin", "admin", "customer"), "status": ("active", "inactive")},
    "projects": {"status": ("active", "completed", "on_hold")},
    "units": {"build_status": ("not_started", "in_progress", "completed")},
    "assignments": {"status": ("active", "inactive"),
                    "payment_method": ("cash", "instalment", "mortgage")},
    "media": {"kind": ("photo", "video", "document")},
}

#: Foreign keys: (table, column, parent table). Parents are matched on ``id``.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("users", "company_id", "companies"),
    ("projects", "company_id", "companies"),
    ("projects", "created_by", "users"),
    ("clusters", "project_id", "projects"),
    ("units", "cluster_id", "clusters"),
    ("assignments", "user_id", "users"),
    ("assignments", "unit_id", "units"),
    ("assignments", "created_by", "users"),
    ("payments", "assignment_id", "assignments"),
    ("payments", "created_by", "users"),
    ("progress", "unit_id", "units"),
    ("progress", "created_by", "users"),
    ("media", "unit_id", "units"),
    ("media", "progress_id", "progress"),
    ("media", "created_by", "users"),
)

#: Tables whose rows carry an author in ``created_by``.
AUTHORED_TABLES = ("projects", "assignments", "payments", "progress", "media")

#: Upload limits: files per upload and bytes per file (50 MiB).
MAX_FILES_PER_UPLOAD = 10
MAX_FILE_BYTES = 50 * 1024 * 1024
