"""Python reference implementations of logic that SQL cannot express, used to verify Spark results on small inputs."""

import csv
import io
import re
from datetime import date

import numpy as np

from tallycast.functions.text import MISSING_MARKERS

EXPECTED_COLUMNS = [
    "g_date",
    "location_name",
    "injury_type_name",
    "vehicle_damage_name",
    "vehicle_collision_type_name",
]

csv.field_size_limit(10_000_000)


def read_upload(text):
    """Parse CSV text and return its status, header and records."""
    rows = [
        row
        for row in csv.reader(
            io.StringIO(text.encode().decode("utf-8-sig"), newline="")
        )
        if row
    ]
    if not rows:
        return "empty", [], []
    header = [name.strip().lower().replace(" ", "_") for name in rows[0]]
    if len(set(header)) < len(header):
        return "repeated_name", header, rows[1:]
    return (
        "ok" if {"g_date", "location_name"} <= set(header) else "missing_required",
        header,
        rows[1:],
    )


def check_upload(text):
    status, header, records = read_upload(text)
    return (
        status,
        ",".join(name for name in EXPECTED_COLUMNS if name not in header),
        sum(name not in EXPECTED_COLUMNS for name in header),
        len(records),
        sum(len(record) < len(header) for record in records),
        sum(len(record) > len(header) for record in records),
    )


def parse_date(text):
    match = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", text or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def ingest(csv_texts):
    """Return the rows expected from ingesting the given uploads."""
    reports = [
        {
            name: value
            for name, value in zip(header, record, strict=False)
            if value not in MISSING_MARKERS
        }
        for status, header, records in map(read_upload, csv_texts)
        for record in records
        if status == "ok" and len(record) <= len(header)
    ]
    columns = sorted({*EXPECTED_COLUMNS, "description"}.union(*reports))
    incidents = {
        tuple(
            (
                parse_date(report["g_date"])
                if name == "g_date"
                else report.get(name, "Unknown")
            )
            for name in columns
        )
        for report in reports
        if parse_date(report.get("g_date")) and "location_name" in report
    }
    rows = []
    for incident in incidents:
        fields = dict(zip(columns, incident, strict=True))
        day, _, injury, damage, collision = base_values = [
            fields[name] for name in EXPECTED_COLUMNS
        ]
        date_parts = (
            day.year,
            day.month,
            day.day,
            day.weekday(),
            (day.month + 2) // 3,
            day.isocalendar().week,
        )
        flags = (
            injury != "Unknown",
            damage not in ("Unknown", "No"),
            "Contact with moving vehicle" in collision,
        )
        rows.append(
            (*base_values, fields["description"], *date_parts, *map(int, flags))
        )
    return rows


def fit_gradient_boosting(features, labels, num_trees, max_depth, learning_rate):
    """Return the fitted values of standard least-squares gradient boosting.

    Predictions start at the label mean, and each tree uses an exhaustive split search with no row subsampling.
    """
    predictions = np.full(len(labels), labels.mean())
    for _ in range(num_trees):
        predictions += learning_rate * _fit_tree(
            features, labels - predictions, max_depth
        )
    return predictions


def _fit_tree(features, residuals, max_depth):
    candidate_splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    predictions = np.full(len(residuals), residuals.mean())
    if max_depth and candidate_splits:
        left_mask = min(
            candidate_splits,
            key=lambda split: sum(
                mask.sum() * residuals[mask].var() for mask in (split, ~split)
            ),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = _fit_tree(
                features[mask], residuals[mask], max_depth - 1
            )
    return predictions
