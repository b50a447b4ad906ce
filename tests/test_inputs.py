"""Tests that batch and streaming reads of input tables are consistent across file formats."""

from datetime import date

import pytest

from tests.building import to_sorted_tuples
from wellpulse.sources.inputs import WELL_PRODUCTION
from wellpulse.streaming.runner import run

HEADER = "reading_id,id_well,prod_date,prod,hours_on,pressure_bar,loaded_at\n"
FILES = {
    "csv": HEADER + '1,"W ""1"", east",2026-05-31,12.5,24,,2026-06-01T00:00:30\n',
    "json": r'{"reading_id": 1, "id_well": "W \"1\", east", "prod_date": "2026-05-31", '
    '"prod": 12.5, "hours_on": 24, "loaded_at": "2026-06-01T00:00:30"}',
}


@pytest.mark.parametrize("form", FILES)
def test_reads_text_formats_with_utc_timestamps(spark, tmp_path, form):
    (tmp_path / f"well_production.{form}").write_text(FILES[form])
    expected = [(1, 'W "1", east', date(2026, 5, 31), 12.5, 24, None, 30)]
    assert to_sorted_tuples(WELL_PRODUCTION.read(spark, str(tmp_path))) == expected

    streamed = []
    writer = WELL_PRODUCTION.stream(spark, str(tmp_path)).writeStream
    run(
        writer.foreachBatch(
            lambda batch_df, _: streamed.extend(to_sorted_tuples(batch_df))
        ),
        str(tmp_path / "out"),
    )
    assert streamed == expected


def test_rejects_csv_with_swapped_columns(spark, tmp_path):
    swapped = FILES["csv"].replace("prod,hours_on", "hours_on,prod")
    (tmp_path / "well_production.csv").write_text(swapped)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        WELL_PRODUCTION.read(spark, str(tmp_path)).collect()


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="well_production"):
        WELL_PRODUCTION.stream(spark, str(tmp_path))
