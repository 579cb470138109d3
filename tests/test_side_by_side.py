"""Independent exports and table writes share the session instead of waiting for each other."""

from threading import Barrier

from marketlens.plans import pack
from marketlens.sources.csv import read_export


def test_reports_are_exported_side_by_side(spark, tmp_path, monkeypatch):
    both_started = Barrier(2, timeout=60)

    def report(n):
        def build(tables):
            both_started.wait()
            return spark.range(n)

        return build

    monkeypatch.setattr(pack, "with_facts", lambda spark, tables: tables)
    monkeypatch.setattr(pack, "REPORTS", {"long": report(5), "short": report(2)})
    found = pack.export_report_pack(spark, {}, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("long", 5), ("short", 2)]
    assert [r.id for r in read_export(spark, str(tmp_path), "short").collect()] == [0, 1]
