"""The watermark stream batch by batch, on made-up ledger lines."""

import datetime as dt

from procura.sources import versioned
from procura.sources.schemas import LEDGER
from procura.streaming import late_arrivals

DAY = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def line(number, created, doc=None, version=0, company="100"):
    row = {"id": number, "company_code": company, "created_at": DAY + dt.timedelta(days=created),
           "doc_date": DAY + dt.timedelta(days=created if doc is None else doc), "modified_at": DAY + dt.timedelta(days=created + version)}
    return tuple(row.get(name) for name in LEDGER.names)


def test_batches_store_only_the_ids_they_bring(spark, tmp_path):
    root = str(tmp_path)
    step = late_arrivals.watermark_step(root)
    batches = [
        [line(1, 0), line(2, 1), line(2, 1), line(2, 1, doc=-30, version=1), line(3, 2, doc=-20, company=None)],
        [line(1, 0, version=20), line(3, 2), line(4, 20), line(5, 21, doc=2)],
    ]
    expected = {(None, -20, 0, 1), ("100", 0, 1, 0), ("100", 1, 1, 0), ("100", 20, 1, 0), ("100", 2, 0, 1)}

    for number in (0, 1, 1):  # the last batch comes again, as after a restart
        step(spark.createDataFrame(batches[number], LEDGER), number)
    counts = late_arrivals.read_counts(spark, root).collect()
    assert {(r.company_code, (r.day - DAY.date()).days, r.accepted, r.late) for r in counts} == expected
    seen = [versioned.read_version(spark, f"{root}/seen", number, late_arrivals.SEEN) for number in range(1, len(batches) + 1)]
    assert [sorted(r.id for r in ids.collect()) for ids in seen] == [[1, 2, 3], [4, 5]]
