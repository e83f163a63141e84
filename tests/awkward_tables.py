"""The smallest test tables, extended with edge-case rows. All added rows, including corrupt files, are synthetic."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from haysift.sources.tables import CARD_FEATURES
from tests.helpers import CARD_HEADER, PAYMENT_HEADER, make_card_line, make_zip

WHEN = datetime(2025, 3, 9, 23, 59, 59)


def write_edge_case_tables(source_dir, target_dir):
    edge_case_rows = {
        "payments_train": _make_payments(
            ["O'Brien \\ `sons`", "😀", "￮", "NA", " two\nlines "]
        ),
        "payments_test": _make_payments(["O'Brien \\ `sons`", "kiosk", "", '"']),
        "payments_later": [
            row[:-1] for row in _make_payments(["kiosk", " online", "😀"])
        ],
        "card_txns": _make_cards(),
        "payment_files": _make_payment_files(),
        "card_archives": _make_card_archives(),
        "score_log": _make_scores(),
        "model_runs": [
            (301, "Payments", "logistic", 1, True, None),
            (302, "payments", "", 1, False, ""),
        ],
        "stored_models": _models(),
    }
    for name, rows in edge_case_rows.items():
        base = pq.read_table(source_dir / f"{name}.parquet")
        added = pa.Table.from_pylist(
            [dict(zip(base.column_names, row, strict=True)) for row in rows],
            base.schema,
        )
        pq.write_table(
            pa.concat_tables([added, base]),
            target_dir / f"{name}.parquet",
            row_group_size=300,
        )


def _make_payments(categories):
    """Build edge-case payments. Train and test share ids, and a third of each table ends up duplicating one payment."""
    records = [
        (7, amount, 3, 1, "online", 1)
        for amount in (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0)
    ]
    records += [
        (None, 12.5, 12, 2, category, label)
        for category in categories
        for label in (0, 2, None)
    ]
    records += [
        (8, None, None, None, None, None),
        (9, 10.0, 11, 2, "retail", 0),
        (9, 10.0, 13, 2, "retail", 1),
    ]
    records += [(1, 10.0, 12, 2, "grocery", 0)] * (400 if len(categories) == 5 else 100)
    return [(-i, *record) for i, record in enumerate(records)]


def _make_cards():
    def make_card(time=3600.0, amount=1.0, label=0):
        return 5, time, *[0.25] * (len(CARD_FEATURES) - 2), amount, label

    records = [
        make_card(amount=value) for value in (None, math.nan, 0.0, -0.0, math.inf)
    ]
    records += [
        make_card(time=value) for value in (math.nan, None, -1.0, -math.inf, -0.0, 0.0)
    ]
    records += [make_card(label=value) for value in (1, 1, 7, None)] + [
        make_card()
    ] * 100
    return [(-i, *record) for i, record in enumerate(records)]


def _make_payment_files():
    lines = [
        '1.,+2,-0,"a,""b""",1',
        '".5","3","4","NA",""',
        "1e999,1,1,x,0",
        " 1,1,1,x,0",
        "1,2147483648,1,x,0",
        "1,1.0,1,x,0",
        "1d,1,1,x,0",
        "Infinity,1,1,x,0",
        "1,１,1,x,0",
        '1,1,1,a"b,0',
        '1,1,1,"open,0',
        '1,1,1,"a"b,0',
        ",,,,",
        "",
        " ",
        "1,1,1,car\rriage,0",
    ]
    texts = [
        "\n".join([PAYMENT_HEADER, *lines]),
        "\r\n".join(["﻿" + PAYMENT_HEADER, *lines, ""]),
        "\n".join(
            [
                PAYMENT_HEADER,
                *(f"{i},1,2,retail,{i % 2}" for i in range(4500)),
                "x,1,2,y,0",
            ]
        ),
        f"\n{PAYMENT_HEADER}\n1,1,1,x,0",
        '"a,b",,c,c\n1,,2.5,NA\n2,,3,7\n9',
        PAYMENT_HEADER,
        "﻿",
        "",
        None,
    ]
    return [
        (-i, "made_up.csv", ("train", "test")[i % 2], WHEN, text)
        for i, text in enumerate(texts)
    ]


def _make_card_archives():
    text = "\n".join([CARD_HEADER, make_card_line(1), make_card_line(1), "bad"])
    archives = [
        make_zip(text),
        make_zip(text, "second member"),
        make_zip(text)[:-30],
        b"",
        None,
    ]
    return [
        (-i, "made_up.zip", WHEN, zip_bytes) for i, zip_bytes in enumerate(archives)
    ]


def _make_scores():
    margins = [0.0, -0.0, 1e-300, -1e300, 1e300, 0.5, math.inf, math.nan, None, 0.5]
    rows = [
        (n, 301, n % 5, n % 2 or None, int(n % 3 == 0), margins[n // 5], WHEN)
        for n in range(50)
    ]
    rows += [(-n, 302, n % 2, 1, 1, 0.5, WHEN) for n in range(30)]
    rows += [(n, 999, 0, 1, int(n % 50 == 0), n % 7 / 7, WHEN) for n in range(1400)]
    return rows + rows[:20]


def _models():
    def make_term(feature, center=0.0, spread=1.0, weight=1.0):
        return {
            "feature": feature,
            "center": center,
            "spread": spread,
            "weight": weight,
        }

    dirty_terms = [
        None,
        make_term(None),
        make_term("amount", weight=math.nan),
        make_term("hour_of_day", center=math.inf),
        make_term("merchant_category_"),
        make_term("merchant_category_O'Brien \\ `sons`", spread=0.0),
        make_term("day_of_week", weight=0.25),
        make_term("day_of_week", weight=0.25),
    ]
    return [
        (1, "empty", False, 0.0, 0.5, []),
        (2, "dirty", True, -1.0, None, dirty_terms),
        (3, "steep", False, 3.0, 1.0, [make_term("amount", 50.0, weight=-1e6)]),
    ]
