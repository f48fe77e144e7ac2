"""Pure-Python reference implementation of raw file replay, with per-folder type inference."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.building import utc_datetime

_COLUMN_TYPES = {
    "bigint": {int},
    "double": {int, float},
    "boolean": {bool},
    "array": {list},
    "struct": {dict},
}


def _drop_nulls(pairs: list[tuple]) -> dict:
    return {key: value for key, value in pairs if value is not None}


def _infer_column_type(samples: list) -> str:
    value_types = {type(value) for value in samples if value is not None}
    return next(
        (
            name
            for name, allowed_types in _COLUMN_TYPES.items()
            if value_types <= allowed_types
        ),
        "string",
    )


def _text(value: object) -> str:
    compact_json = json.dumps(
        value, separators=(",", ":"), sort_keys=True, ensure_ascii=False
    )
    return value if isinstance(value, str) else compact_json


def _cast_to_common_type(value: object, samples: list) -> object:
    """Cast a value to the common type of all values observed for the same field."""
    match value is not None and _infer_column_type(samples):
        case "array":
            items = [item for sample in samples if sample for item in sample]
            return [_cast_to_common_type(item, items) for item in value]
        case "struct":
            structs = [sample for sample in samples if sample]
            return {
                key: _cast_to_common_type(
                    value[key], [sample.get(key) for sample in structs]
                )
                for key in value
            }
        case "double":
            return float(value)
        case "string":
            return _text(value)
    return value


def reference_typed_versions(data_dir: str) -> pa.Table:
    """Replay ``log_files`` and return one row per non-null field of each record version."""
    events_by_record = defaultdict(list)
    samples = defaultdict(list)
    for file in pq.read_table(f"{data_dir}/log_files.parquet").to_pylist():
        try:
            event = json.loads(file["body"] or "", object_pairs_hook=_drop_nulls)
        except ValueError:
            continue
        if (
            type(event) is dict
            and type(event.get("id")) is str
            and type(event.get("ts")) is int
        ):
            payloads = [
                event[p] if type(event.get(p)) is dict else {} for p in ("data", "set")
            ]
            events_by_record[file["folder"], event["id"]].append(
                (event["ts"], file["seq"], *payloads)
            )
            for key, value in (*payloads[0].items(), *payloads[1].items()):
                samples[file["folder"], key].append(value)
    rows = []
    for (folder, record_id), events in events_by_record.items():
        events.sort()
        state = dict(events[0][2])
        bounds = [f"{utc_datetime(ts):%F %T}" for ts, *_ in events] + [
            "2999-12-31 00:00:00"
        ]
        for index, (ts, seq, _, changes) in enumerate(events):
            state |= changes
            version = {
                "folder": folder,
                "id": record_id,
                "seq": seq,
                "ts": ts,
                "eff_from": bounds[index],
                "eff_to": bounds[index + 1],
                "is_current": int(index == len(events) - 1),
            }
            for key, value in state.items():
                column_type = _infer_column_type(samples[folder, key])
                value = _cast_to_common_type(value, samples[folder, key])
                output_values = (
                    (None, value) if column_type == "double" else (_text(value), None)
                )
                column_names = (
                    "field_name",
                    "column_type",
                    "text_value",
                    "number_value",
                )
                rows.append(
                    version
                    | dict(zip(column_names, (key, column_type, *output_values)))
                )
    return pa.Table.from_pylist(rows)
