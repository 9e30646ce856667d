import csv

import pytest
from tallycast.plans.published import export_pseudonymised_forecast
from tests.helpers import collect_rows


def read_exported_files(output_dir, year):
    contents = []
    for path in sorted(
        output_dir.glob(f"ranked_forecast/prediction_year={year}/*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            contents.append(list(csv.reader(csv_file)))
    return contents


def test_pseudonymised_export_does_not_leak_names_or_salt(spark, awkward_dir, tmp_path):
    # Both salts are dummy test values.
    first_rows = collect_rows(
        export_pseudonymised_forecast(
            spark, awkward_dir, salt="pepper", output_dir=tmp_path
        )
    )
    second_rows = collect_rows(
        export_pseudonymised_forecast(
            spark, awkward_dir, salt="nutmeg", output_dir=tmp_path
        )
    )
    text = "".join(
        path.read_text() for path in tmp_path.glob("pseudonymised_forecast/*.csv")
    )
    assert text.startswith("prediction_year,location_code,predicted_count\n")
    assert all(code in text for _, code, _ in second_rows)
    assert not any(
        secret in text
        for secret in ["Depot", "Hub", "nutmeg", *(code for _, code, _ in first_rows)]
    )
