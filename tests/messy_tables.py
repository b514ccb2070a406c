"""Generate small input tables with a much higher rate of data quality issues than real data.

All data, including the corrupted text, is synthetic test data from a seeded generator.
"""

import csv
import io
import json
import math
from random import Random

from tests.builders import (
    bundle,
    chunk,
    dataset,
    day,
    export_file,
    timestamp_at,
    request,
    weekly,
)

ACCENTED_TERMS = ["café", "cafe\N{COMBINING ACUTE ACCENT}"]
TERMS = [
    "tea",
    "Tea",
    "green tea",
    'the "best" tea',
    *ACCENTED_TERMS,
    "お茶",
    "🍵",
    "50% off",
    "a\\b",
    "x|y",
    "",
]
GEOS = ["XA", "XA", "XA", "XA-R1", "XB", "ZZ", "", None]
EDGE_CASE_NUMBERS = [" 42 ", "\t7", "+8", "-3", "-0", "37.50", "<1", "<15"]
DIRTY_VALUES = [
    None,
    "",
    "NaN",
    "inf",
    "1d",
    "1e2",
    ".5",
    "5.",
    *EDGE_CASE_NUMBERS,
    "< 1",
    "250",
]
EDGE_CASE_DATES = [
    "",
    "2024-2-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "0000-01-01",
    "24-01-05",
    "２０２４-01-05",
]
TERM_LISTS = [None, " ,", "tea, Tea", "Tea,\ttea\N{NO-BREAK SPACE},tea", "a*b~c+d/e&f"]
REQUESTED_RANGES = [
    "2024-01-01%202024-03-01",
    "2024-01-01+2024-03-01",
    "2024-02-30 2024-03-01",
    "all",
    "today%205-y",
    "",
]
CHUNK_CONFIGS = [(20, 8), (20, 8), (30, 12), (12, 9), (25, 2), (25, 0), (20, -3)]

# Load delays in hours after the initial download. Rows arrive up to four months late.
DELAYS = [0, 0, 0, 0.2, 24, 24.5, 3000]


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    datasets = [_random_dataset(rng, dataset_id) for dataset_id in range(-1, 45)]
    bundles, files = _random_bundles(rng)
    chunk_rows = _corrupt_readings(
        rng,
        [
            row
            for dataset_spec in datasets[2:]
            for row in _random_chunk_readings(rng, dataset_spec)
        ],
        "obs_date",
    )
    weekly_rows = _corrupt_readings(
        rng,
        [
            row
            for dataset_spec in datasets
            for row in _random_weekly_readings(rng, dataset_spec)
        ],
        "ref_date",
    )
    return {
        "plan_requests": [
            _random_request(rng, request_id) for request_id in range(300)
        ],
        "bundles": bundles,
        "export_files": files + rng.sample(files, 10),
        "datasets": datasets[:-2] + _edge_case_datasets(),
        "chunk_readings": chunk_rows,
        "weekly_readings": weekly_rows,
        "daily_targets": [
            row for dataset_id in range(0, 52, 2) for row in _targets(rng, dataset_id)
        ],
        "seam_reviews": [_random_review(rng, review_id) for review_id in range(250)],
        "geos": [
            {"geo": "XA", "geo_name": "Aland"},
            {"geo": "XA-R1", "geo_name": "Upper, Aland", "parent_geo": "XA"},
            {"geo": "XB", "geo_name": "Beland"},
        ],
        "volatile_periods": [_random_period(rng, period_id) for period_id in range(25)],
    }


def _true_interest(term: str, offset: int) -> float:
    """Return a term's ground-truth interest on a day: weekly seasonality, a longer cycle and occasional spikes."""
    term_idx = TERMS.index(term)
    spike = 3 if offset % 37 == term_idx else 1
    return (
        spike
        * (2 + math.sin(offset % 7 + term_idx) / 2 + math.sin(offset / 23))
        / (1 + term_idx**2 / 4)
    )


def _export_values(rng: Random, terms: list[str], offsets: range) -> dict[str, list]:
    levels = {
        term: [
            _true_interest(term, offset) * rng.uniform(0.9, 1.1) for offset in offsets
        ]
        for term in terms
    }
    peak = max((level for column in levels.values() for level in column), default=1)
    constant_value = rng.choice([None] * 14 + [0, 50])
    return {
        term: [
            round(100 * level / peak) if constant_value is None else constant_value
            for level in levels[term]
        ]
        for term in terms
    }


def _sample_terms(rng: Random, terms: list[str]) -> list[str]:
    return [term for term in terms if rng.random() > 0.04] + rng.choices(
        TERMS, k=rng.random() < 0.1
    )


def _random_dataset(rng: Random, dataset_id: int) -> dict:
    start_offset, (chunk_days, overlap_days) = rng.randrange(120), rng.choice(
        CHUNK_CONFIGS
    )
    terms = rng.choices(TERMS + ["tea"] * 4, k=rng.randint(1, 4))
    config = {
        "geo": rng.choice(GEOS),
        "chunk_days": chunk_days,
        "overlap_days": overlap_days,
    }
    return dataset(
        dataset_id,
        terms,
        start_offset,
        start_offset + rng.choice([0, 15, 60, 100, 130]),
        **config,
    )


def _edge_case_datasets() -> list[dict]:
    return [
        dataset(50, []),
        dataset(51, [None, "tea", "tea"]),
        dataset(52, first=9, last=3),
        dataset(53, chunk_days=0, overlap_days=-2),
        dataset(54, chunk_days=5, overlap_days=5),
        dataset(55, TERMS, chunk_days=10**6),
    ]


def _chunk_windows(dataset_spec: dict) -> list[range]:
    start_offset, end_offset = (
        (dataset_spec[column] - day(0)).days for column in ("start_date", "end_date")
    )
    chunk_days = dataset_spec["chunk_days"]
    overlap_days = dataset_spec["overlap_days"]
    starts = range(
        start_offset,
        max(start_offset, end_offset - overlap_days) + 1,
        chunk_days - overlap_days,
    )
    return [range(start, min(start + chunk_days, end_offset + 1)) for start in starts]


def _random_chunk_readings(rng: Random, dataset_spec: dict) -> list[dict]:
    readings = []
    for chunk_idx, window in enumerate(_chunk_windows(dataset_spec)):
        for fetch_hour in rng.sample(
            range(0, 2600, 7), rng.choice([0] + [1] * 20 + [2, 2, 3])
        ):
            start, download_rows = window.start + rng.choice([0] * 20 + [-2, 1]), []
            for term, values in _export_values(
                rng, _sample_terms(rng, dataset_spec["terms"]), window
            ).items():
                download_rows += chunk(
                    chunk_idx,
                    start,
                    values,
                    term,
                    dataset_spec["dataset_id"],
                    fetch_hour,
                )
            readings += (
                [{**row, "obs_date": None} for row in download_rows]
                if rng.random() < 0.03
                else download_rows
            )
    return readings


def _random_weekly_readings(rng: Random, dataset_spec: dict) -> list[dict]:
    return [
        {**row, "ref_date": day(i)} if dataset_spec["dataset_id"] % 9 == 0 else row
        for fetch_hour in rng.sample(
            range(0, 2600, 7), rng.choice([0, 1, 1, 1, 1, 1, 2])
        )
        for term, values in _export_values(
            rng, _sample_terms(rng, dataset_spec["terms"]), range(3, 260, 7)
        ).items()
        for i, row in enumerate(
            weekly(values, term, dataset_spec["dataset_id"], fetch_hour)
        )
    ]


def _corrupt_readings(
    rng: Random, readings: list[dict], date_column: str
) -> list[dict]:
    corrupted_rows = []
    for row in readings + rng.sample(readings, len(readings) // 10):
        corruptions = [
            {date_column: None},
            {"raw_value": rng.choice(DIRTY_VALUES)},
            {"raw_value": "9"},
        ]
        corruption = rng.choice([{}] * 50 + corruptions)
        delay = (
            timestamp_at(rng.choice(DELAYS) if row["dataset_id"] % 3 else 0)
            - timestamp_at()
        )
        corrupted_rows.append(
            {**row, **corruption, "loaded_at": row["fetched_at"] + delay}
        )
    rng.shuffle(corrupted_rows)
    return corrupted_rows


def _targets(rng: Random, dataset_id: int) -> list[dict]:
    scale = rng.choice([0, -5, 3, 100, 100, 100, 10**6])
    missing_offsets = rng.choice([range(0), range(0), range(50, 200)])
    offsets = [
        offset
        for offset in range(rng.choice([1, 75, 76, 135, 260, 260, 260]))
        if offset not in missing_offsets
    ]
    units = {
        offset: round(scale * _true_interest("tea", offset) * rng.uniform(0.8, 1.2))
        for offset in offsets
    }
    return [
        {
            "dataset_id": dataset_id,
            "obs_date": day(offset),
            "units": rng.choice(
                [units[offset]] * 20 + [2 * units[offset], None, 0, -2]
            ),
            "recorded_at": timestamp_at(rng.randrange(2)),
        }
        for offset in offsets + rng.choices(offsets, k=20)
    ]


def _random_review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "dataset_id": rng.randrange(45),
        "chunk_idx": rng.randrange(6),
        "verdict": rng.choice(["smooth", "smooth", "stepped", "Stepped", None]),
        "reviewed_at": timestamp_at(rng.choice([10, 20, 4000])),
    }


def _random_period(rng: Random, period_id: int) -> dict:
    start_offset = rng.randrange(-20, 400)
    end_offset = start_offset + rng.choice(
        [-2, 0, 3, 8, 8, 100 if period_id == 7 else 1]
    )
    period = {
        "period_id": period_id,
        "geo": rng.choice(GEOS),
        "period_name": f"sale {period_id % 3}",
    }
    return {**period, "first_date": day(start_offset), "last_date": day(end_offset)}


def _random_request(rng: Random, request_id: int) -> dict:
    start_offset = rng.choice([0, 0, 31, 45])
    return request(
        request_id,
        rng.choice([str(day(start_offset))] * 60 + [None, *EDGE_CASE_DATES]),
        str(
            day(start_offset + rng.choice([-1, 0, 6, 7, 74, 75, 88, 89, 134, 135, 400]))
        ),
        chunk_days=rng.choice([None] * 8 + [89, 90, 30, 16, 1, 0, -(2**31)]),
        overlap_days=rng.choice([None] * 8 + [0, 1, 29, 74, 75, -1, 2**31 - 1]),
        geo=rng.choice([*GEOS, " X/é"]),
        terms_text=rng.choice([*TERM_LISTS, ",".join(rng.sample(TERMS, 6))]),
        hl=rng.choice([None, "", "en US"]),
        out_dir=rng.choice([None, "", "/", "my files//"]),
        wanted=rng.choice([None, "daily", "hourly", " WEEKLY "]),
        submitted_at=timestamp_at(rng.randrange(3)),
    )


def _random_bundles(rng: Random) -> tuple[list[dict], list[dict]]:
    bundles, files = [], []
    for bundle_id in range(90):
        dataset_spec = {
            **_random_dataset(rng, bundle_id),
            "start_date": day(0),
            "end_date": day(rng.choice([10, 30, 45])),
        }
        terms = list(dict.fromkeys(dataset_spec["terms"]))
        windows = {
            f"my files/chunk {i}.csv": window
            for i, window in enumerate(_chunk_windows(dataset_spec)[:4])
            if window
        }
        notes = rng.choice(
            [None, {}, {"exogeneity": "Category\nlevel", "history": ["first", None]}]
        )
        bundles.append(bundle(bundle_id, _random_manifest(rng, windows), notes=notes))
        for path, window in {
            **windows,
            "weekly.csv": range(rng.choice([6] * 9 + [300]), 330, 7)[:8],
        }.items():
            for _ in range(rng.choice([0] + [1] * 30 + [2, 2])):
                text = _random_csv_text(rng, _sample_terms(rng, terms), window)
                if files and rng.random() < 0.04:
                    text = rng.choice(files)["csv_text"]
                saved_as = f"stray {len(files)}.csv" if rng.random() < 0.03 else path
                files.append(
                    export_file(
                        len(files),
                        text,
                        saved_as,
                        bundle_id,
                        **_random_download_metadata(rng),
                    )
                )
    return bundles, files


def _random_manifest(rng: Random, windows: dict[str, range]) -> str | None:
    entries = [
        {
            "index": 7,
            "start": str(day(window[0])),
            "end": str(day(window[-1])),
            "url": "é",
            "filename": path,
        }
        | rng.choice(
            [{}] * 20
            + [
                {"filename": 5, "path": path},
                {"path": "old"},
                {"start": "2024-1-1", "url": {}},
            ]
        )
        for path, window in windows.items()
    ]
    text = json.dumps(entries, indent=rng.choice([None, 2]))
    malformed = [
        text[:-2],
        text + " and more",
        text.replace('"', "'"),
        json.dumps(entries[0]),
        " [ ] ",
        "",
        "null",
    ]
    edge_cases = [
        json.dumps([*entries, extra])
        for extra in (None, "a.csv", [], {"filename": None}, entries[0])
    ]
    return rng.choice([text] * 50 + [None] * 8 + malformed + edge_cases)


def _random_csv_text(rng: Random, terms: list[str], window: range) -> str | None:
    date_format = rng.choice(["%Y-%m-%d"] * 12 + ["%d/%m/%Y", "%d/%m/%Y", " %m/%d/%Y"])
    columns = _export_values(rng, terms, window)
    suffix = rng.choice(["", ": (Aland)", " : (Upper, Aland)"])
    csv_rows = [
        [
            rng.choice(["Day"] * 40 + ["week", " DATE ", "Month"]),
            *(term + suffix for term in terms),
        ]
    ]
    for i, offset in enumerate(window):
        cells = [
            rng.choice(DIRTY_VALUES) if rng.random() < 0.04 else columns[term][i]
            for term in terms
        ]
        csv_rows.append(
            [
                rng.choice(
                    [day(offset).strftime(date_format)] * 60
                    + ["", "2024-02-30", "45712"]
                ),
                *cells,
            ]
        )
    if rng.random() < 0.15:
        csv_rows = [cells[::-1] for cells in csv_rows]
    preambles = [[["Section: all"], []]] * 30 + [
        [],
        [["a", "b"]] * 3 + [[], []],
        [[]] * 5,
        [["a"]] * 4,
    ]
    footers = [[]] * 40 + [
        [["Last period is incomplete"]],
        [[], ["  "]],
        [csv_rows[-1]],
        [csv_rows[-1] + ["1"]],
        [csv_rows[0]],
    ]
    csv_rows = rng.choice(preambles) + csv_rows + rng.choice(footers)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 5 + [csv.QUOTE_ALL])
    csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    ).writerows(csv_rows)
    csv_text = buffer.getvalue()
    return rng.choice(
        [csv_text] * 120
        + ["\N{BOM}" + csv_text, csv_text.rstrip()] * 15
        + [None, " \n", "<html>", "Day,tea"]
    )


def _random_download_metadata(rng: Random) -> dict:
    date_range = rng.choice(REQUESTED_RANGES)
    geo_param = rng.choice(
        ["&geo=XA", "&geo=XA%2DR1&geo=XB", "&geo=", "&geo", "&xgeo=XB", "&geo=Z+Z", ""]
    )
    terms_param = rng.choice(
        ["&q=tea", "&q=50%,caf%C3%A9,+,%2B", "&q=a,b,c%2Cd,e,f", "&q=what?", ""]
    )
    url = f"https://index.example/explore?date={date_range}{geo_param}{terms_param}"
    return {
        "source_url": rng.choice(
            [url] * 12 + [None, "", "https://index.example/q=tea"]
        ),
        "hl": rng.choice(["en-GB"] * 4 + ["en-US", "en-us", None]),
        "fetch_method": rng.choice(["manual", "", None]),
        "original_name": rng.choice(["timeline (2).csv", "", None]),
        "downloaded_at": timestamp_at(rng.choice([0, 30])),
    }
