"""Table schemas: columns, data types and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

INT_MAX = 2**31 - 1
BIGINT_MAX = 2**63 - 1

# Allowed values of the enum columns, in declaration order.
ADMISSION_STATUSES = ("Active", "Discharged", "Transferred")
BED_STATUSES = ("Available", "Occupied", "Maintenance")
DOCTOR_STATUSES = ("Available", "Busy", "On Leave", "Fatigued")
GENDERS = ("Male", "Female", "Other")
NOTIFICATION_TYPES = ("Info", "Warning", "Critical")
ROLES = ("admin", "doctor")

# Sentinel for columns that default to the run timestamp.
RUN_TIME = "CURRENT_TIMESTAMP"


@dataclass(frozen=True)
class Field:
    """A column definition. ``check`` is a SQL predicate on the typed row; ``default`` is given as a string."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    values: tuple[str, ...] = ()
    default: str | None = None
    check: str | None = None
    refers_to: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def altered(self, column: str, **overrides) -> Table:
        fields = (
            replace(field, **overrides) if field.name == column else field
            for field in self.fields
        )
        return Table(self.name, tuple(fields))

    def without(self, column: str) -> Table:
        return Table(
            self.name, tuple(field for field in self.fields if field.name != column)
        )


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


def _id_field(name: str, refers_to: str | None = None) -> Field:
    return Field(name, "bigint", required=True, refers_to=refers_to)


HOSPITAL = _table(
    "hospital",
    _id_field("hospital_id"),
    Field("name", "string", required=True, max_length=100, check="trim(name) <> ''"),
    Field("location", "string", max_length=100),
    Field("contact_no", "string", max_length=15),
)
WARD = _table(
    "ward",
    _id_field("ward_id"),
    Field("ward_type", "string", max_length=50),
    Field("capacity", "int", required=True, check="capacity > 0"),
    _id_field("hospital_id", "hospital"),
)
BED = _table(
    "bed",
    _id_field("bed_id"),
    Field("bed_type", "string", required=True, max_length=50),
    Field("status", "string", values=BED_STATUSES, default="Available"),
    _id_field("ward_id", "ward"),
)
DOCTOR = _table(
    "doctor",
    _id_field("doctor_id"),
    Field("name", "string", max_length=100),
    Field("specialization", "string", max_length=100),
    Field("availability_status", "string", values=DOCTOR_STATUSES, default="Available"),
    Field("fatigued_until", "timestamp_ntz"),
)
PATIENT = _table(
    "patient",
    _id_field("patient_id"),
    Field("name", "string", max_length=100),
    Field("age", "int", check="age BETWEEN 0 AND 120"),
    Field("gender", "string", values=GENDERS),
    Field("emergency_level", "string", max_length=20),
)
ADMISSION = _table(
    "admission",
    _id_field("admission_id"),
    Field("admission_date", "timestamp_ntz", required=True),
    Field(
        "discharge_date", "date", check="discharge_date >= CAST(admission_date AS date)"
    ),
    Field("status", "string", values=ADMISSION_STATUSES, default="Active"),
    _id_field("patient_id", "patient"),
    _id_field("doctor_id", "doctor"),
    _id_field("bed_id", "bed"),
)
MEDICAL_RESOURCE = _table(
    "medical_resource",
    _id_field("resource_id"),
    Field("resource_name", "string", required=True, max_length=100),
)
INVENTORY = _table(
    "inventory",
    _id_field("inventory_id"),
    Field("quantity", "int", required=True, check="quantity >= 0"),
    Field("threshold_level", "int", required=True, check="threshold_level >= 0"),
    _id_field("hospital_id", "hospital"),
    _id_field("resource_id", "medical_resource"),
)
NOTIFICATION = _table(
    "notification",
    _id_field("notification_id"),
    Field("message", "string", required=True, max_length=255),
    Field("type", "string", values=NOTIFICATION_TYPES, default="Warning"),
    Field("is_read", "boolean", default="0"),
    Field("created_at", "timestamp_ntz", default=RUN_TIME),
)
STAFF_ACCOUNT = _table(
    "staff_account",
    Field("username", "string", required=True, max_length=50),
    Field("created_at", "timestamp", default=RUN_TIME),
    Field("role", "string", values=ROLES, default="admin"),
    Field("doctor_id", "bigint", refers_to="doctor"),
)
# Some sites keep this additional mapping from user accounts to doctors. It can be loaded, but no job depends on it.
DOCTOR_USER_MAP = _table(
    "doctor_user_map",
    Field("username", "string", required=True, max_length=50),
    _id_field("doctor_id", "doctor"),
)
REQUEST_LOG = _table(
    "request_log",
    _id_field("seq"),
    Field("ts", "timestamp_ntz", required=True),
    Field("logged_at", "timestamp_ntz", required=True),
    Field("kind", "string", required=True),
    Field("role", "string"),
    Field("admission_id", "bigint"),
    Field("patient_id", "bigint"),
    Field("doctor_id", "bigint"),
    Field("bed_id", "bigint"),
    Field("ward_id", "bigint"),
    Field("hospital_id", "bigint"),
    Field("inventory_id", "bigint"),
    Field("notification_id", "bigint"),
    Field("name", "string"),
    Field("age", "int"),
    Field("gender", "string"),
    Field("emergency_level", "string"),
    Field("discharge_date", "date"),
    Field("status", "string"),
    Field("bed_type", "string"),
    Field("action", "string"),
    Field("amount", "int"),
    Field("resource_name", "string"),
    Field("quantity", "int"),
    Field("threshold_level", "int"),
)
DELETION_REQUEST = _table(
    "deletion_request",
    _id_field("seq"),
    Field("table_name", "string"),
    Field("row_key", "string"),
)
LANDING_LINE = _table(
    "landing_line",
    Field("file_name", "string", required=True),
    Field("line_no", "int", required=True),
    Field("site", "string", required=True),
    Field("feed", "string", required=True),
    Field("line", "string", required=True),
)

STORED_TABLES = (
    HOSPITAL,
    WARD,
    BED,
    DOCTOR,
    PATIENT,
    ADMISSION,
    MEDICAL_RESOURCE,
    INVENTORY,
    NOTIFICATION,
    STAFF_ACCOUNT,
)
TABLES = {
    table.name: table
    for table in (*STORED_TABLES, DOCTOR_USER_MAP, REQUEST_LOG, LANDING_LINE)
}

# Table schemas for a site backup, keyed by the table names used in the backup.
CURRENT_BACKUP_LAYOUT = {
    "hospital": HOSPITAL,
    "ward": WARD,
    "bed": BED,
    "doctor": DOCTOR,
    "patient": PATIENT,
    "admission": ADMISSION,
    "resource": MEDICAL_RESOURCE,
    "inventory": INVENTORY,
    "notification": NOTIFICATION,
}
OLD_BACKUP_LAYOUT = {
    **{
        name: table
        for name, table in CURRENT_BACKUP_LAYOUT.items()
        if name != "notification"
    },
    "doctor": DOCTOR.without("fatigued_until").altered(
        "availability_status", values=("Available", "Busy", "On Leave")
    ),
    "admission": ADMISSION.altered("admission_date", type="date"),
}
# A full installation backup also includes user accounts, with UTC timestamps. Password hashes are never loaded.
_LOGIN_FIELDS = STAFF_ACCOUNT.altered("created_at", type="timestamp_ntz").fields
FULL_BACKUP_LAYOUT = {
    **CURRENT_BACKUP_LAYOUT,
    "users": _table(
        "staff_account",
        _LOGIN_FIELDS[0],
        Field("password_hash", "string"),
        *_LOGIN_FIELDS[1:],
    ),
    "doctor_user_map": DOCTOR_USER_MAP,
}
BACKUP_LAYOUTS = {"dump_old": OLD_BACKUP_LAYOUT, "dump_new": CURRENT_BACKUP_LAYOUT}

# Required fields for each request kind.
REQUEST_FIELDS = {
    "register_patient": ("patient_id", "name", "age", "gender", "emergency_level"),
    "admit": ("admission_id", "patient_id", "doctor_id", "bed_id"),
    "discharge": ("admission_id", "discharge_date"),
    "set_doctor_status": ("doctor_id", "status"),
    "add_bed": ("bed_id", "ward_id", "bed_type"),
    "remove_bed": ("bed_id",),
    "set_bed_status": ("bed_id", "status"),
    "delete_admission": ("admission_id",),
    "delete_patient": ("patient_id",),
    "move_stock": ("inventory_id", "action", "amount"),
    "add_stock_item": ("resource_name", "hospital_id", "quantity", "threshold_level"),
    "dismiss_alert": ("notification_id",),
}
