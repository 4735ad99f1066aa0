"""Pure-Python reference implementation of the request rules, applied sequentially to in-memory dicts."""

import unicodedata
from datetime import datetime, time

from wardflow import Policy
from wardflow.model.schema import REQUEST_FIELDS, STORED_TABLES


def fold_case_and_accents(text):
    decomposed = unicodedata.normalize("NFD", text or "")
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).lower()


class RequestRejected(Exception):
    pass


def require(condition, reason):
    if not condition:
        raise RequestRejected(reason)


class ReferenceModel:
    """Store each table as a dict indexed by primary key. ``outcomes`` maps each ``seq`` to its request and result."""

    def __init__(self, tables, policy=Policy(), rest_timer=False):
        for table in STORED_TABLES:
            setattr(
                self,
                table.name,
                {row[table.key]: dict(row) for row in tables[table.name]},
            )
        self.log = tables["request_log"]
        self.policy = policy
        self.rest_timer = rest_timer
        self.outcomes = {}

    def run(self, kinds):
        for seq, request in sorted(
            {row["seq"]: row for row in self.log if row["kind"] in kinds}.items()
        ):
            self.now, self.role = request["ts"], (request["role"] or "admin").lower()
            self.notes = self.outcomes[seq] = {
                **request,
                "accepted": False,
                "caused_fatigue": False,
            }
            self.notes.update(reason=None, new_quantity=None, new_id=None)
            if self.rest_timer:
                self.end_rests(self.now)
            field_values = [request[name] for name in REQUEST_FIELDS[request["kind"]]]
            try:
                require(None not in field_values, "malformed")
                getattr(self, request["kind"])(*field_values)
                self.notes["accepted"] = True
            except RequestRejected as exc:
                self.notes["reason"] = str(exc)
        return self

    def rows(self, table_name):
        return list(getattr(self, table_name).values())

    def results(self, columns):
        return [
            {name: outcome[name] for name in columns}
            for outcome in self.outcomes.values()
        ]

    def register_patient(self, patient_id, name, age, gender, level):
        require(patient_id not in self.patient, "duplicate_id")
        require(
            0 <= age <= 120 and gender.lower() in ("male", "female", "other"),
            "constraint",
        )
        require(len(name) <= 100 and len(level) <= 20, "constraint")
        self.patient[patient_id] = dict(
            patient_id=patient_id,
            name=name,
            age=age,
            gender=gender.capitalize(),
            emergency_level=level,
        )

    def admit(self, admission_id, patient_id, doctor_id, bed_id):
        require(patient_id in self.patient, "patient_not_found")
        require(doctor_id in self.doctor, "doctor_not_found")
        level = self.patient[patient_id]["emergency_level"]
        doctor = self.doctor[doctor_id]
        care_level = next(
            (candidate for candidate in self.policy.levels if candidate.name == level),
            None,
        )
        require(not self._resting(doctor), "doctor_fatigued")
        require(
            care_level and doctor["specialization"] in care_level.specializations,
            "specialization_mismatch",
        )
        require(
            not self._stays(patient_id=patient_id, status="Active"), "already_admitted"
        )
        require(bed_id in self.bed, "bed_not_found")
        require(self.bed[bed_id]["status"] == "Available", "bed_unavailable")
        require(
            self.bed[bed_id]["bed_type"] in care_level.bed_types, "bed_type_mismatch"
        )
        require(admission_id not in self.admission, "duplicate_id")
        self.admission[admission_id] = dict(
            admission_id=admission_id,
            admission_date=self.now,
            discharge_date=None,
            status="Active",
        ) | dict(patient_id=patient_id, doctor_id=doctor_id, bed_id=bed_id)
        self.bed[bed_id]["status"], doctor["availability_status"] = "Occupied", "Busy"
        if (
            level == "Critical"
            and self._critical_load(doctor_id) >= self.policy.fatigue.limit
        ):
            doctor.update(
                availability_status="Fatigued",
                fatigued_until=self.now + self.policy.fatigue.rest,
            )
            self.notes["caused_fatigue"] = True

    def discharge(self, admission_id, discharge_date):
        require(admission_id in self.admission, "not_found")
        stay = self.admission[admission_id]
        require(stay["status"] != "Discharged", "already_discharged")
        discharged_at = datetime.combine(
            discharge_date, time.min if self.policy.strict_dates else time.max
        )
        require(discharged_at >= stay["admission_date"], "constraint")
        should_release = stay["status"] is not None
        stay.update(status="Discharged", discharge_date=discharge_date)
        if should_release:
            self.bed.get(stay["bed_id"], {})["status"] = "Available"
        if should_release and not self._stays(
            doctor_id=stay["doctor_id"], status="Active"
        ):
            self.doctor.get(stay["doctor_id"], {})["availability_status"] = "Available"

    def set_doctor_status(self, doctor_id, status):
        require(
            status in ("Available", "Busy", "On Leave", "Fatigued"), "invalid_status"
        )
        require(doctor_id in self.doctor, "not_found")
        require(
            status == "Fatigued" or not self._resting(self.doctor[doctor_id]),
            "fatigue_locked",
        )
        fatigued_until = (
            self.now + self.policy.fatigue.rest if status == "Fatigued" else None
        )
        self.doctor[doctor_id].update(
            availability_status=status, fatigued_until=fatigued_until
        )

    def add_bed(self, bed_id, ward_id, bed_type):
        require(bed_type in self.policy.new_bed_types, "invalid_type")
        require(bed_id not in self.bed, "duplicate_id")
        require(ward_id in self.ward, "ward_not_found")
        self.bed[bed_id] = dict(
            bed_id=bed_id, bed_type=bed_type, status="Available", ward_id=ward_id
        )

    def remove_bed(self, bed_id):
        require(bed_id in self.bed, "not_found")
        require(self.bed[bed_id]["status"] != "Occupied", "occupied")
        require(not self._stays(bed_id=bed_id), "referenced")
        del self.bed[bed_id]

    def set_bed_status(self, bed_id, status):
        require(status in ("Available", "Occupied", "Maintenance"), "invalid_status")
        require(bed_id in self.bed, "not_found")
        self.bed[bed_id]["status"] = status

    def delete_admission(self, admission_id):
        self.admission.pop(admission_id, None)

    def delete_patient(self, patient_id):
        require(
            patient_id not in self.patient or not self._stays(patient_id=patient_id),
            "referenced",
        )
        self.patient.pop(patient_id, None)

    def move_stock(self, inventory_id, action, amount):
        require(action != ("add" if self.role == "doctor" else "use"), "forbidden")
        require(inventory_id in self.inventory, "not_found")
        require(action in ("use", "add"), "invalid_action")
        item = self.inventory[inventory_id]
        old_quantity = item["quantity"]
        threshold = item["threshold_level"]
        require(action == "add" or amount <= old_quantity, "insufficient_stock")
        new_quantity = (
            old_quantity + amount if action == "add" else old_quantity - amount
        )
        require(0 <= new_quantity < 2**31, "constraint")
        require(
            item["resource_id"] in self.medical_resource
            or not new_quantity <= threshold < old_quantity,
            "constraint",
        )
        item["quantity"] = self.notes["new_quantity"] = new_quantity
        if new_quantity <= threshold < old_quantity:
            name = self.medical_resource[item["resource_id"]]["resource_name"]
            message = f'Low Stock Alert: "{name}" is at {new_quantity} (Threshold: {threshold})'
            notification_id = self.notes["new_id"] = (
                max(self.notification, default=0) + 1
            )
            self.notification[notification_id] = dict(
                notification_id=notification_id,
                message=message,
                type="Critical",
                is_read=False,
                created_at=self.now,
            )

    def add_stock_item(self, name, hospital_id, quantity, threshold):
        require(len(name) <= 100, "constraint")
        matching_ids = [
            key
            for key, row in self.medical_resource.items()
            if fold_case_and_accents(row["resource_name"])
            == fold_case_and_accents(name)
        ]
        resource_id = min(
            matching_ids, default=max(self.medical_resource, default=0) + 1
        )
        self.medical_resource.setdefault(
            resource_id, dict(resource_id=resource_id, resource_name=name)
        )
        unique_key = dict(hospital_id=hospital_id, resource_id=resource_id)
        require(
            not any(
                unique_key.items() <= item.items() for item in self.inventory.values()
            ),
            "already_tracked",
        )
        require(
            hospital_id in self.hospital and quantity >= 0 and threshold >= 0,
            "constraint",
        )
        inventory_id = self.notes["new_id"] = max(self.inventory, default=0) + 1
        self.inventory[inventory_id] = dict(
            inventory_id=inventory_id,
            quantity=quantity,
            threshold_level=threshold,
            **unique_key,
        )

    def dismiss_alert(self, notification_id):
        self.notification.get(notification_id, {})["is_read"] = True

    def _stays(self, **filters):
        return [
            stay for stay in self.admission.values() if filters.items() <= stay.items()
        ]

    def _critical_load(self, doctor_id):
        window_start = self.now - self.policy.fatigue.window
        recent_stays = (
            stay
            for stay in self._stays(doctor_id=doctor_id)
            if stay["admission_date"] >= window_start
        )
        levels = (
            self.patient.get(stay["patient_id"], {}).get("emergency_level")
            for stay in recent_stays
        )
        return sum(fold_case_and_accents(level) == "critical" for level in levels)

    def _resting(self, doctor):
        return (
            doctor["availability_status"] == "Fatigued"
            and (doctor["fatigued_until"] or datetime.max) > self.now
        )

    def end_rests(self, now):
        self.now = now
        for doctor in self.doctor.values():
            if doctor["availability_status"] == "Fatigued" and not self._resting(
                doctor
            ):
                doctor.update(availability_status="Available", fatigued_until=None)
