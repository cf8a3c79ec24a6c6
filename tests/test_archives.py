"""Timetables read from zip archives on disk. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import zipfile

from headway.plans import timetable_store
from headway.sources.archives import FILES, columns_of, read_archives


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


STOP_TIMES = ('stop_sequence,note,trip_id,stop_id,departure_time,arrival_time\r\n'
              '10,x, T 1 ,"a,""b""\nc",08:00:00,\r\n9,,Ünï,S2,25:10:00,25:09:30\r\n2,,unknown,S3,09:00:00,09:00:00\r\n\r\nbad,,Ünï,S4\r\n')


def write_zip(path: str, texts: dict[str, str], encoding: str = "utf-8") -> str:
    """Returns the name that the archive's version will get."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("stops.txt", "stop_id\r\nS2\r\n")
        for name, text in texts.items():
            archive.writestr(name, text.encode(encoding))
    return hashlib.sha256(open(path, "rb").read()).hexdigest()[:6]


def publish(folder: str) -> str:
    os.makedirs(folder)
    texts = {file: ",".join(columns_of(table).names) + "\n" for file, table in FILES.items() if file != "frequencies.txt"}
    texts |= {"trips.txt": "trip_id,route_id,service_id\n T 1 ,R,S\nÜnï,R,S\n", "stop_times.txt": STOP_TIMES}
    digest = write_zip(f"{folder}/good.zip", texts, "utf-8-sig")
    write_zip(f"{folder}/latin.zip", texts, "latin-1")
    whole = open(f"{folder}/good.zip", "rb").read()
    open(f"{folder}/cut.zip", "wb").write(whole[:len(whole) // 2])
    open(f"{folder}/again.zip", "wb").write(whole)
    # The last bytes of the compressed stop times are changed, so their checksum fails after the first rows.
    place = whole.index(b"PK\x01\x02")
    open(f"{folder}/damaged.zip", "wb").write(whole[:place - 3] + b"\0\0\0" + whole[place:])
    return digest


def test_archives_fill_the_store(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    digest = publish(folder)
    report = timetable_store.import_archives(read_archives(spark, folder), store)
    got = {(r[0], r[1]): r[2:] for r in rows(report.where("archive = 'again'"), "table_name", "column_name", "row_count",
                                             "filled", "distinct_values", "min_value", "max_value")}
    assert report.select("archive").distinct().count() == 1  # the first by name of two equal archives
    assert got["timetable_stop_times", "stop_sequence"] == (4, 3, 3, "2", "10")
    assert got["timetable_stop_times", "trip_id"] == (4, 4, 3, " T 1 ", "Ünï")
    assert got["timetable_stop_times", "stop_id"] == (4, 4, 4, "S2", 'a,"b"\nc')
    assert got["timetable_stop_times", "arrival_time"] == (4, 2, 2, "09:00:00", "25:09:30")
    assert got["timetable_routes", "route_type"] == (0, 0, 0, None, None)
    assert not any(table == "timetable_frequencies" for table, _ in got)

    versions = timetable_store.available_versions(spark, store)
    assert {r[0] for r in rows(versions, "schedule_digest")} == {digest} and versions.count() == len(FILES)
    stops = timetable_store.read_version(spark, store, "timetable_stop_times", digest)
    assert rows(stops, "trip_id", "stop_sequence", "arrival_sec") == [(" T 1 ", 10, None), ("Ünï", 9, 90570), ("Ünï", None, None)]
    problems = dict(rows(spark.read.parquet(f"{store}/rejected/*"), "archive", "problem"))
    assert set(problems) == {"latin", "cut", "damaged"} and "codec" in problems["latin"]


def test_known_archives_are_skipped_and_old_versions_leave_the_list(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    os.makedirs(folder)
    names = []
    for n in range(4):
        names.append(write_zip(f"{folder}/{n}.zip", {"agency.txt": f"agency_id\n{n}\n"}))
        os.utime(f"{folder}/{n}.zip", (1_700_000_000 + n,) * 2)
        report = timetable_store.import_archives(read_archives(spark, folder), store, max_versions=3)
        assert rows(report.where("column_name = 'agency_id'"), "archive", "min_value") == [(str(n), str(n))]
    listed = timetable_store.available_versions(spark, store)
    assert {r[0] for r in rows(listed, "schedule_digest")} == set(names[1:])
