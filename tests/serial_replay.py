"""Reference implementation of replay that applies messages sequentially to Python dicts."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from binledger.schema import COMPANY_REQUESTS, NORMALISED_TABLES, TABLES

EDITABLE_COLUMNS = {
    "companies": ["control_method", "short_name", "is_subsidiary", "updated_at"],
    "trash_cans": ["category_id", "value", "workshop_id", "updated_at"],
    "type_of_waste": TABLES["type_of_waste"].columns[1:],
    "price_list": ["price"],
}
DELETABLE_TABLES = [*EDITABLE_COLUMNS, "contacts", "workshops"]


class Refused(Exception):
    pass


def require(condition) -> None:
    if not condition:
        raise Refused


def parse_date(text: str | None) -> date | None:
    if text is None:
        return None
    require(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text))
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise Refused from None


class SerialReplay:
    """Apply ``feeds`` to ``tables`` in place, recording each applied message's ``(feed, seq)``."""

    def __init__(self, tables: dict[str, list[dict]], feeds: dict[str, list[dict]]):
        self.tables = tables
        self.applied = set()
        self._generated = set()
        self._new_pickups = []
        self._marks = {
            t.name: self._mark(t.name, feeds) for t in NORMALISED_TABLES if t.serial
        }
        handlers = {
            "master_changes": self._change,
            "company_requests": self._request,
            "pickup_feed": self._pickup,
        }
        messages_by_sort_key = {
            (message["sent_at"], priority, message["seq"]): (feed, message)
            for priority, feed in enumerate(handlers)
            for message in feeds[feed]
        }
        for _, (feed, message) in sorted(messages_by_sort_key.items()):
            try:
                handlers[feed](message)
            except Refused:
                continue
            self.applied.add((feed, message["seq"]))
        self._roll_back_spoiled_batches(feeds["pickup_feed"])

    def _mark(self, table_name, feeds):
        key = TABLES[table_name].serial
        ids = [row[key] for row in self.tables[table_name]]
        if table_name in ("companies", "trash_cans"):
            id_column_by_op = {"insert": key, "rekey": f"new_{key}"}
            changes = [m for m in feeds["master_changes"] if m["target"] == table_name]
            ids += [
                m[id_column_by_op[m["op"]]]
                for m in changes
                if m["op"] in id_column_by_op
            ]
        return max((value for value in ids if value is not None), default=0)

    def _find(self, table_name, row_id):
        key = TABLES[table_name].serial
        matches = [row for row in self.tables[table_name] if row[key] == row_id]
        require(matches and (table_name, row_id) not in self._generated)
        return matches[0]

    def _require_free(self, table_name, row_id):
        require(row_id is not None and row_id >= 0)
        require(
            all(
                row[TABLES[table_name].serial] != row_id
                for row in self.tables[table_name]
            )
        )

    def _check(self, table_name, values):
        for field in TABLES[table_name].fields:
            if field.name in values and field.parent:
                self._find(field.parent, values[field.name])
            if field.limit:
                require(len(values.get(field.name) or "") <= field.limit)

    def _add(self, table_name, message, values):
        key = TABLES[table_name].serial
        values = {
            "created_at": message["sent_at"],
            "updated_at": message["sent_at"],
        } | values
        if key and values.get(key) is None:
            values[key] = self._marks[table_name] + message["seq"]
            self._generated.add((table_name, values[key]))
        self.tables[table_name].append(
            {column: values.get(column) for column in TABLES[table_name].columns}
        )
        return self.tables[table_name][-1]

    def _children(self, table_name):
        return [
            (t.name, f)
            for t in NORMALISED_TABLES
            for f in t.foreign_keys
            if f.parent == table_name
        ]

    def _change(self, message):
        table_name, op = message["target"], message["op"]
        set_columns = message["set_columns"] or []
        values = {
            column: message[column]
            for column in EDITABLE_COLUMNS.get(table_name, [])
            if column in set_columns
        }
        if op == "insert" and table_name in ("trash_cans", "type_of_waste"):
            self._insert(table_name, message, values)
        elif op == "update" and table_name in EDITABLE_COLUMNS:
            self._update(table_name, message, values)
        elif op == "delete" and table_name in DELETABLE_TABLES:
            self._delete(table_name, message[TABLES[table_name].serial])
        else:
            require(op == "rekey" and table_name in ("companies", "trash_cans"))
            key = TABLES[table_name].serial
            self._rekey(table_name, message[key], message[f"new_{key}"])

    def _insert(self, table_name, message, values):
        values.pop("updated_at", None)
        if table_name == "trash_cans":
            defaults = {
                "category_id": None,
                "workshop_id": None,
                "value": Decimal("0.75"),
            }
            values = defaults | values | {"trash_can_id": message["trash_can_id"]}
            if values["trash_can_id"] is not None:
                self._require_free(table_name, values["trash_can_id"])
        elif values.get("hazard_class") is None:
            values["hazard_class"] = 4
        self._check(table_name, values)
        self._add(table_name, message, values)

    def _update(self, table_name, message, values):
        row = self._find(table_name, message[TABLES[table_name].serial])
        self._check(table_name, values)
        if table_name == "type_of_waste":
            candidates = (values.get("hazard_class"), row["hazard_class"], 4)
            values["hazard_class"] = next(
                value for value in candidates if value is not None
            )
        if "updated_at" in row and any(
            row[column] != values[column] for column in values
        ):
            values.setdefault("updated_at", message["sent_at"])
        row.update(values)

    def _delete(self, table_name, row_id):
        row = self._find(table_name, row_id)
        for child, field in self._children(table_name):
            require(
                not field.restricts
                or all(r[field.name] != row_id for r in self.tables[child])
            )
        self.tables[table_name].remove(row)
        for child, field in self._children(table_name):
            self.tables[child] = [
                r for r in self.tables[child] if r[field.name] != row_id
            ]

    def _rekey(self, table_name, old_id, new_id):
        row = self._find(table_name, old_id)
        self._require_free(table_name, new_id)
        row[TABLES[table_name].serial] = new_id
        for child, field in self._children(table_name):
            for child_row in self.tables[child]:
                if child_row[field.name] == old_id:
                    child_row[field.name] = new_id

    def _request(self, message):
        self._check(COMPANY_REQUESTS.name, message)
        require((message["inn"] or 0) >= 0 and message["is_subsidiary"] in (None, 0, 1))
        start_date = parse_date(message["start_date"])
        existing_inns = {company["inn"] for company in self.tables["companies"]} - {
            None
        }
        require(message["inn"] not in existing_inns)
        company = self._add(
            "companies", message, message | {"full_name": message["c_full_name"]}
        )
        details = message | {
            "company_id": company["company_id"],
            "start_date": start_date,
        }
        self._add(
            "leaders_of_companies",
            message,
            details | {"full_name": message["l_full_name"]},
        )
        self._add("lease_contract", message, details)

    def _pickup(self, message):
        values = {}
        if (text := message["dump_date"]) is not None:
            values["dump_date"] = None if text == "NULL" else parse_date(text)
        if (text := message["is_paid"]) is not None:
            require(text in ("0", "1", "NULL"))
            values["is_paid"] = None if text == "NULL" else text == "1"
        if message["trash_can_id"] is not None or message["op"] == "insert":
            values["trash_can_id"] = self._find("trash_cans", message["trash_can_id"])[
                "trash_can_id"
            ]
        if message["op"] == "delete":
            self._delete("coming_out", message["coming_out_id"])
            return
        if message["op"] == "insert":
            pickup = self._add("coming_out", message, {"is_paid": False})
            self._new_pickups.append((message, pickup))
        else:
            require(message["op"] == "update")
            pickup = self._find("coming_out", message["coming_out_id"])
        pickup.update(values)
        container = self._find("trash_cans", pickup["trash_can_id"])
        price = self._find("price_list", container["category_id"])["price"]
        pickup["total_amount"] = None
        if None not in (price, container["value"]):
            unrounded_amount = price * container["value"]
            pickup["total_amount"] = unrounded_amount.quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )

    def _roll_back_spoiled_batches(self, feed):
        inserts = [message for message in feed if message["op"] == "insert"]
        failed_batch_ids = {
            m["batch_id"]
            for m in inserts
            if ("pickup_feed", m["seq"]) not in self.applied
        }
        rolled_back_ids = set()
        for message, pickup in self._new_pickups:
            if message["batch_id"] in failed_batch_ids:
                self.applied.remove(("pickup_feed", message["seq"]))
                rolled_back_ids.add(pickup["coming_out_id"])
        pickups = self.tables["coming_out"]
        self.tables["coming_out"] = [
            row for row in pickups if row["coming_out_id"] not in rolled_back_ids
        ]
