"""Edge-case rows for every input table. All rows, including the corrupt ones, are synthetic."""

import datetime as dt
import io
import json
import random
import warnings
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candlelake.sources.landing import SNAPSHOT_HEADER


def make_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> dt.datetime:
    """Return a UTC timestamp, where day 1 is 2025-01-01."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    return start + dt.timedelta(days=day - 1, hours=hour, microseconds=microsecond)


def make_dates(
    count: int, start_date: dt.date = dt.date(2023, 12, 20)
) -> list[dt.date]:
    return [start_date + dt.timedelta(days=offset) for offset in range(count)]


def make_csv_lines(symbol: str, dates: list[dt.date], close: float = 10) -> list[str]:
    return [
        f"{symbol},{day:%Y%m%d},10,99,1,{close + n % 7},100"
        for n, day in enumerate(dates)
    ]


def make_csv_text(*lines: str, header: str = SNAPSHOT_HEADER) -> str:
    return "\n".join([header, *lines]) + "\n"


def make_zip_bytes(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def _snapshot_files():
    return [
        (1, "in/a/x.HSX.Upto02.01.2025.csv", make_timestamp(3)),
        (2, "in/a b/100% [x]/x.hnx+UPCOM.Upto02.01.2025.csv", make_timestamp(15)),
        (3, "in/a/_x.UPCOM.Upto01.02.2025.csv", make_timestamp(15, microsecond=1)),
        (4, "../x.HSX.Upto31.12.2024.csv", make_timestamp(70, hour=23)),
        (5, "in/historical/x.HSX.02.01.2025.csv", make_timestamp(3)),
        (6, "in/đ:historical.Upto30.02.2025.Upto01.03.2025.csv", make_timestamp(80)),
        (7, "in/empty.HNX.Upto01.01.0000.csv", make_timestamp(4)),
    ]


def _raw_bars():
    numbers = ["5.", ".5", "+3", "-0", " 7 ", "1e2"]
    numbers += ["1e999", "-1e999", "1d", "0x1p3", "\t8", ".", ""]
    dates = [
        "20240229",
        "20230229",
        " 20240301 ",
        "\t20240302",
        "2024-03-03",
        "00000101",
        "  ",
    ]
    tickers = ["nan", "\u3000đxy\u2003", " ", None, 'A"B,C', "007", "LINE\n", "#HASH"]
    dirty_rows = (
        [
            ("NUM", f"202401{10 + n}", text, "1", None, text, "1")
            for n, text in enumerate(numbers)
        ]
        + [
            ("VOL", f"202401{10 + n}", text, "1", "1", "1", text)
            for n, text in enumerate(numbers)
        ]
        + [
            ("DAY", text, "1", "1", "1", "1", "1")
            for text in [*dates, "15821010", "20240304\n"]
        ]
        + [(text, "20240105", "1", "1", "1", "1", "1") for text in tickers]
        + [(None,) * 7]
    )

    def parse_lines(lines):
        return [tuple(line.split(",")) for line in lines]

    records_by_file = {
        1: parse_lines(
            make_csv_lines("TWENTY", make_dates(12))
            + make_csv_lines("SHORT", make_dates(19))
        )
        + dirty_rows,
        2: parse_lines(
            make_csv_lines("twenty", make_dates(5), 20)
            + make_csv_lines("TWENTY", make_dates(2))
        ),
        3: parse_lines(
            make_csv_lines("TWENTY", make_dates(3), 30)
            + ["TWENTY,20231220,10,99,1,0,100"]
        ),
        4: parse_lines(
            make_csv_lines("TWENTY", make_dates(20), 40)
            + make_csv_lines("SPLIT", make_dates(22), 5)
        ),
        5: parse_lines(make_csv_lines("SHORT", make_dates(25))),
        6: parse_lines(
            make_csv_lines("SHORT", make_dates(4), 50) + ["SPLIT,20231220,x,99,1,5,100"]
        ),
        99: parse_lines(make_csv_lines("ORPHAN", make_dates(21))),
    }
    return [
        (file_id, line_no, *record)
        for file_id, records in records_by_file.items()
        for line_no, record in enumerate(records, start=2)
    ]


def _stored_bars():
    rng = random.Random(7)
    random_walk = [100.0]
    for _ in range(1100):
        random_walk.append(round(random_walk[-1] * rng.uniform(0.96, 1.04), 2))
    closes = {
        "FLAT": [0.1] * 300,
        "HALTED": random_walk[:30] + [random_walk[29]] * 1100,
        "LONG": random_walk,
        "TWIN": [close * 1000 for close in random_walk],
        "RISING": [float(n) for n in range(1, 21)],
        "NINETEEN": random_walk[:19],
        "SLIPPED": random_walk[:40] + [random_walk[40] * 1000] + random_walk[41:90],
        "SPLIT": [10.0 + n % 7 for n in range(22)],
        "Đ/A=B %20*": random_walk[:3],
        "007": random_walk[:1],
        "lower": random_walk[:21],
        "": random_walk[:2],
    }
    start_dates = {name: dt.date(2021, 11, 25) for name in ("HALTED", "LONG", "TWIN")}
    bars = [
        (
            symbol,
            day,
            close,
            close * 1.1,
            close * 0.9,
            close,
            0.0 if symbol == "FLAT" else n % 9,
        )
        for symbol, series in closes.items()
        for n, close in enumerate(series)
        for day in [start_dates.get(symbol, make_dates(1)[0]) + dt.timedelta(days=n)]
    ]
    bars += [
        ("RISING", make_dates(2)[1], None, None, None, 2.0, 5.0),
        ("RISING", make_dates(3)[2], 0.0, 1.0, 2.0, 3.0, 5.0),
        ("RISING", make_dates(4)[3], 1.0, 1.0, 1.0, None, 5.0),
        ("RISING", make_dates(5)[4], 1.0, 1.0, 1.0, -1.0, 5.0),
        ("NINETEEN", make_dates(20)[19], 1.0, 1.0, 1.0, 1.0, -5.0),
    ]
    return [(row_id, *bar) for row_id, bar in enumerate(bars, start=-5)]


def _symbol_index():
    exchanges = {
        "LONG": "HOSE",
        "RISING": "hose",
        "FLAT": None,
        "HALTED": "",
        "lower": "Đx",
        "A\\B.C": "HNX",
        "100%_SURE": "HNX",
        "VERYLONGSYMBOLNAME": "HNX",
        "\U0001f600Z": "UPCOM",
        "ＡZ": "UPCOM",
        "": "UPCOM",
    }
    null_fields = (None,) * 5
    rows = [
        (s, exchange, f"symbol={s}/year=2024", *null_fields)
        for s, exchange in exchanges.items()
    ]
    rows += [("MANY", "HOSE", f"file-{n:02}", *null_fields) for n in range(25)]
    rows += [(f"S{n:03}", "BIG", "file", *null_fields) for n in range(300)]
    return rows + [
        (
            "007",
            "HNX",
            "symbol=007/year=2023",
            None,
            *make_dates(1) * 2,
            1,
            make_timestamp(1),
        )
    ]


def _api_requests():
    bounds = [
        (None, None, None),
        ("", "2024-01-05", False),
        ("2024-01-01", "", True),
        ("2024-02-01", "2024-01-01", True),
        ("2024-02-30", None, True),
        ("2024-1-05", None, True),
        (None, "2024-01-05\n", True),
        ("0001-01-01", "9999-12-31", False),
    ]
    search_terms = [
        *(
            "%",
            "_",
            "____________",
            "l_ng",
            "\\",
            "a\\b.",
            "A.B",
            "0%_s",
            " many\t",
            "\u00a0",
        ),
        *(
            "ONGSYMBOLNAM",
            "VERYLONGSYMBOLGAME",
            "\U0001f600_",
            "_Z",
            "%%S%1%",
            "[",
            "$",
            None,
        ),
    ]
    requests = [("history", s, *b, None) for s in ("RISING", "LONG") for b in bounds]
    for symbol in ("FLAT", "HALTED", "MANY", "LOWER", "", None):
        requests += [("history", symbol, *bounds[0], None)]
    requests += [("search", term, None, None, None, 1) for term in search_terms]
    for limit in (None, -1, 0, 1, 256, 257):
        for exchange in ("big", "đX", "", " HOSE", None):
            requests += [("exchange", exchange, None, None, None, limit)]
        requests += [("symbols", None, None, None, None, limit)]
    requests += [("History", "LONG", None, None, None, None)]
    rows = [
        (request_id, make_timestamp(1), *request)
        for request_id, request in enumerate(requests)
    ]
    return rows + rows[::3]


def _archives():
    name = "x.HSX.Upto02.01.2025.csv"
    valid_zip = make_zip_bytes(
        (name, make_csv_text(*make_csv_lines("ZIP", make_dates(21))))
    )
    quoted_csv = make_csv_text(
        '"1,5",ZIP,20231220,1,1,1,77,1,2,"say ""hi"""',
        'a"b,"ZIP"S,20231221,,"",1,1,1,2,',
        ',ZIP,20231222,1,1,1,1,1,2,"open',
        "",
        " ",
        ",ZIP,20231223,1,1,1,1,1,2,3,4",
        header='"N,ote", <TICKER> ,Date,open,high,low,<close>,volume,close,',
    )
    mixed_zip = make_zip_bytes(
        ("d/", ""),
        (f"d/{name}", "\ufeff" + quoted_csv.replace("\n", "\r\n")),
        ("Upto/notes.txt", b"bad \xff\xe2\x82 bytes\rmore\n\nlast\r"),
        ("Upto/notes.txt", "\n"),
        ("historical.csv", "<Ticker>,<Close>\nZIP,1"),
        ("blank_historical.csv", "\n" + make_csv_text()),
        ("mark_historical.csv", "\ufeff"),
    )
    older_zip = make_zip_bytes(
        (
            "x.Upto01.01.2025.csv",
            make_csv_text(*make_csv_lines("ZIP", make_dates(23), 60)),
        )
    )
    twentieth_bar = "NINETEEN,20250102,1,1,1,1,1"
    revised_zip = make_zip_bytes(
        (name, make_csv_text(*make_csv_lines("ZIP", make_dates(9), 70), twentieth_bar))
    )
    corrupt_zips = [b"", valid_zip[:-9], valid_zip.replace(b"ZIP,", b"ZAP,", 1)]
    contents = [
        valid_zip,
        mixed_zip,
        older_zip,
        revised_zip,
        valid_zip,
        make_zip_bytes(),
        *corrupt_zips,
    ]
    arrival_times = [
        make_timestamp(5),
        make_timestamp(5, 0, 2),
        make_timestamp(90),
        make_timestamp(5, 0, 1),
        make_timestamp(4),
    ] + [make_timestamp(5)] * 4
    return [
        (n, f"in/{n}", *pair)
        for n, pair in enumerate(zip(arrival_times, contents), start=1)
    ]


def _download_runs():
    attempts = [
        ("20250102", None, "e1", "m2", "7", None, 1),
        ("20250102", True, "e2", "m1", "7", None, 1),
        ("20250102", True, "", "", "0100", None, 1),
        ("20250102", False, "e3", None, " 100", None, 8),
        ("20250102", True, "e3", None, None, "HTTP 404", 1),
        ("20250102", True, "e4", None, "9" * 30, "", 1),
        ("20250102", True, "e4", None, "0", None, 4),
        ("20250103", True, "e1", None, None, None, 2),
        ("20250106", True, None, None, "0", None, 12345),
        ("20250107", True, "e1", None, None, None, 3),
        *(
            (date, True, None, None, None, None, 7)
            for date in (None, "", " 20250102", "20250230")
        ),
    ]
    rows = [
        (n, "odd feed", make_timestamp(10, n // 2), *attempt)
        for n, attempt in enumerate(attempts)
    ]
    return rows + rows[:2]


def _download_ledger():
    def make_entry(date, path, status, size=100, feed="odd feed"):
        note = 'say "đ"\\\n'
        file_metadata = (
            "https://x.zip",
            path,
            "00",
            size,
            "m1",
            "e1",
            make_timestamp(2, 1, 120),
        )
        return feed, date, *file_metadata, status, 3, note

    return [
        make_entry("20250102", "staging/odd/kept.zip", "downloaded"),
        make_entry("20250103", "staging/odd/lost.zip", "skipped"),
        make_entry("20250106", "staging/odd/kept.zip", "downloaded", size=0),
        make_entry("20250107", "staging/odd/kept.zip", None),
        make_entry("2024", None, "failed"),
        make_entry("20260101", None, "failed", feed="late/feed=1"),
        ("", "20250227", *(None,) * 10),
    ]


def _manifests():
    entries = {
        "20250102": {
            "url": 5,
            "size": "100",
            "members_count": True,
            "note": "",
            "Status": "x",
        },
        "20250103": {
            "size": 1.0,
            "members_count": 2**31,
            "downloaded_at": "2025-01-02T01:00:00Z",
        },
        "20250106": {
            "size": 2**63,
            "downloaded_at": "2025-03-09T02:30:00.5",
            "etag": {"a": 1},
        },
        "20250107": '{"url": "text, not an object"}',
        "": {},
    }
    duplicate_keys_json = (
        '{"a": {"size": 1}, "a": {"size": 2, "size": 3}, "b": {}, "b": null}'
    )
    bodies = [
        duplicate_keys_json,
        duplicate_keys_json + " x",
        duplicate_keys_json[:-3],
        "[{}]",
        "{'a': {}}",
        None,
    ]
    bodies += [json.dumps(entries)]
    rows = [
        (manifest_id, "odd feed", make_timestamp(3), body)
        for manifest_id, body in enumerate(bodies)
    ]
    return rows + [
        (20, "late/feed=1", make_timestamp(3), duplicate_keys_json),
        (19, "late/feed=1", make_timestamp(4), ""),
    ]


def _listing_pages():
    def make_link(day):
        return f"x.SolieuGD.Upto{day}012025.zip"

    page = f"""<![strange[ x ]]><!-- <a href="{make_link("02")}"> -->
        <script>w('<a href="/js/{make_link("02")}">')</script><img alt="a > b" href="{make_link("02")}">
        <a data-href="/no/{make_link("02")}"><a href><a href="{make_link("02")}?dl=1"><a href="{make_link("32")}">
        <A title="a > b" HREF = '../up/{make_link("02")}'><a href="/second/{make_link("02")}">
        <a href=//mirror.example/Upto06012025/{make_link("03")}>
        <a href="/get?a=1&amp;f=x.&#83;olieuGD.Upto07012025.zip"><!-- <a href="{make_link("08")}">"""
    url = "https://odd.example/a/b/list.html?page=1"
    fetches = [
        (make_timestamp(1), page),
        (make_timestamp(10, 2), page),
        (make_timestamp(10, 2), None),
        (make_timestamp(10, 3), page),
        (make_timestamp(11), ""),
    ]
    return [
        (page_id, "odd feed", fetched_at, url, text)
        for page_id, (fetched_at, text) in enumerate(fetches)
    ]


def _file_inventory():
    old_paths = [
        *(
            "logs",
            "logs/deep/a.log",
            "Logs/a.log",
            ".DS_Store",
            "staging/.DS_Store",
            "~",
            "a.TMP",
        ),
        *(
            "staging/odd/kept.zip",
            "staging/odd/historical/Upto.csv",
            "staging/odd/sub/a.zip",
        ),
        *("staging/deep/a.zip", "staging/deep/historical/sub/Upto.csv"),
        *(
            "parquet/symbol=A=B/year=007/x.PARQUET",
            "parquet/symbol=A/symbol=/x.parquet",
        ),
        *(
            "parquet/year=1/year=12345/symbol=%41.parquet",
            "parquet/xsymbol=A/x.parquet",
        ),
    ]
    return [(path, 100, make_timestamp(1)) for path in old_paths] + [
        ("staging/odd/just-small.zip", 1048575, make_timestamp(1)),
        ("staging/odd/not-small.zip", 1048576, make_timestamp(1)),
        ("logs/just-old.log", 1, make_timestamp(44, microsecond=-1)),
        ("logs/not-old.log", 2**40, make_timestamp(44)),
        ("just-old.bak", 1, make_timestamp(67, microsecond=-1)),
        ("not-old.bak", 1, make_timestamp(67)),
    ]


def _instruments():
    return [
        (-1, " flat\xa0", "FUND\t", make_timestamp(1)),
        (-2, "FLAT", " ", make_timestamp(2)),
        (-3, None, "bond", make_timestamp(1)),
    ]


EDGE_CASE_ROW_BUILDERS = {
    "snapshot_files": _snapshot_files,
    "raw_bars": _raw_bars,
    "stored_bars": _stored_bars,
    "symbol_index": _symbol_index,
    "api_requests": _api_requests,
    "archives": _archives,
    "download_runs": _download_runs,
    "download_ledger": _download_ledger,
    "manifests": _manifests,
    "listing_pages": _listing_pages,
    "file_inventory": _file_inventory,
    "instruments": _instruments,
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the input tables from ``source`` to ``target`` with the awkward rows added."""
    for name, build_rows in EDGE_CASE_ROW_BUILDERS.items():
        table = pq.read_table(source / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True)) for row in build_rows()
        ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
