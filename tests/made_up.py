"""Test data factories. All payments, customers, alerts and malformed files in this module are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.config import TIME_ORIGIN
from riskloom.functions.money import with_risk_columns
from riskloom.schemas import COMPONENTS, PAYMENT, PAYMENT_HEADERS
from riskloom.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(PAYMENT_HEADERS.values())
AREA_NAMES = [
    "North",
    "north",
    " North ",
    "",
    "NA",
    'Gate "2", East',
    "two\nlines",
    "cr\r\nlf",
    "a\\b",
]
AREA_NAMES += ["\u00e9", "e\u0301", "ｚ", "😀"]


def day(day_number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=day_number - 1)


def make_timestamp(offset_days: int) -> datetime:
    return datetime(2025, 2, 1, 3, 4, 5, 678901, tzinfo=timezone.utc) + timedelta(
        days=offset_days
    )


def payment(row_id: int = 1, label: int | None = 0, **changes) -> dict:
    """Build a valid `raw_transactions` or `scoring_transactions` row, with `changes` overriding the defaults."""
    row = {
        "source_row_id": row_id,
        "scoring_row_id": row_id,
        "delivery_date": day(10),
        "time_seconds": 1000.0 + row_id,
        **dict.fromkeys(COMPONENTS, 0.5),
        "amount": Decimal(100),
        "class": label,
        "transaction_type": "B2C",
        "time_days": 0.01,
        "geo_area": "North",
        "customer_id": 1,
        "customer_type": "LOCAL",
        "age": 30,
        "is_3ds": 1,
        "is_tokenized": 0,
    }
    return row | changes


def fact(transaction_id: int, on: int = 1, label: int = 0, **changes) -> dict:
    seconds = changes.pop("time_seconds", (on - 1) * 86_400.0 + transaction_id % 1000)
    row = payment(label=label, time_seconds=seconds) | {
        "transaction_id": transaction_id,
        "transaction_ts": TIME_ORIGIN + timedelta(seconds=seconds),
        "transaction_date": day(on),
        "geo_area_id": 1,
        "is_3ds": True,
        "is_tokenized": False,
    }
    return row | changes


def score(
    transaction_id: int | None,
    risk: float | None = 0.5,
    on: int = 1,
    run: int = 1,
    **changes,
) -> dict:
    """Build a row for any of the score tables."""
    row = {
        "transaction_id": transaction_id,
        "transaction_date": day(on),
        "model_version": "v1",
        "scored_at": make_timestamp(run),
        "risk_score": risk,
        "threshold_used": 0.5,
        "flag_xgb": False,
        "iforest_score": 0.1,
        "iforest_flag": False,
        "lof_flag": None,
    }
    return row | changes


def make_alert(
    alert_number: int, transaction_id: int | None, on: int = 1, **changes
) -> dict:
    """Build an `alerts` or `incoming_alerts` row."""
    row = {
        "alert_id": alert_number,
        "request_id": alert_number,
        "created_at": make_timestamp(1),
        "transaction_id": transaction_id,
        "transaction_date": day(on),
        "alert_type": "velocity",
        "severity": 3,
        "details": '{"note": "made up"}',
    }
    return row | changes


def csv_line(row: dict, columns: list[str] = PAYMENT.names) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.get(name) for name in columns)
    return buffer.getvalue()


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, list(rows)))


def make_raw_transactions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "raw_transactions", *rows)


def facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return with_risk_columns(make_df(spark, "fact_transactions", *rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_training_payments(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate payments with a 10% fraud rate and signal in `v1` and `v2`. Some rows have missing or unknown values."""
    rng, rows = random.Random(seed), []
    missing_values = [
        {"v3": NAN},
        {"amount": None},
        {"geo_area": None},
        {"customer_id": None, "customer_type": "?"},
    ]
    for row_id in range(1, n_rows + 1):
        label = int(row_id % 10 == 0)
        values = {name: rng.gauss(0, 1) for name in COMPONENTS}
        values |= {name: rng.gauss(2.5 * label, 1) for name in ("v1", "v2")}
        values |= {
            "amount": Decimal(rng.randrange(1, 500)),
            "geo_area": rng.choice(["North", "South"]),
        }
        values |= rng.choice([{}] * 20 + missing_values)
        rows.append(
            payment(
                row_id,
                label,
                delivery_date=day(1 + row_id * 21 // (n_rows + 1)),
                **values,
            )
        )
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all tables, covering ties, boundary values, skewed keys and every kind of invalid input row."""
    rng = random.Random(seed)
    amounts = [
        Decimal(text)
        for text in (
            "0",
            "0.00015",
            "0.005",
            "1.004999",
            "10",
            "12",
            "49999.999999",
            "50000",
        )
    ]
    fact_rows = [
        fact(
            3 * index,
            day_number,
            int(day_number != 4 and rng.random() < 0.3),
            time_seconds=(day_number - 1) * 86_400.0 + rng.choice([0, 1, 86_399.5]),
            amount=(
                Decimal("999999999999.999999") if index == 5 else rng.choice(amounts)
            ),
            customer_id=rng.choice([1, 1, 1, 2, 3, 4, -5]),
            geo_area_id=2 * rng.randrange(len(AREA_NAMES) - 3),
            transaction_type=rng.choice(["B2C", "B2B"]),
            is_3ds=rng.random() < 0.5,
        )
        for index, day_number in enumerate(rng.choices([1, 2, 4, 5], k=700))
    ]
    return {
        "dim_geo_area": [
            {"geo_area_id": 2 * n, "geo_area_name": name}
            for n, name in enumerate(AREA_NAMES[:-2])
        ],
        "dim_customer": [
            {"customer_id": n, "customer_type": "LOCAL", "age": 30}
            for n in (1, 2, 3, 4, -5, 6)
        ],
        "fact_transactions": fact_rows,
        **_make_edge_case_histories(rng, fact_rows),
        **_make_edge_case_payments(rng, fact_rows),
        "transaction_csv_lines": [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, lines in enumerate(_make_edge_case_csv_files(), -1)
            for line_no, text in enumerate(lines, 1)
        ],
    }


def _make_edge_case_histories(
    rng: random.Random, fact_rows: list[dict]
) -> dict[str, list[dict]]:
    def make_scores(version: str, run_number: int, n_rows: int) -> list[dict]:
        return [
            score(
                row["transaction_id"],
                rng.choice(
                    [
                        0.0,
                        0.01,
                        0.1621,
                        0.5,
                        0.9,
                        0.99,
                        0.999,
                        1.0,
                        rng.random(),
                        rng.random(),
                    ]
                ),
                row["transaction_date"].day,
                run_number,
                model_version=version,
                iforest_score=rng.choice([None, NAN, INF, -0.25, 0.25, rng.random()]),
                iforest_flag=rng.choice([None, True, False]),
                lof_flag=rng.choice([None, True, False]),
            )
            for row in rng.sample(fact_rows, n_rows)
        ]

    def make_alerts(*variants: dict) -> list[dict]:
        sampled_rows = rng.choices(fact_rows[:40], k=6 * len(variants))
        return [
            make_alert(2 * n, row["transaction_id"], row["transaction_date"].day)
            | variants[n % len(variants)]
            for n, row in enumerate(sampled_rows)
        ]

    score_history = [
        *make_scores("v1", 1, 600),
        *make_scores("v3", 2, 400),
        *make_scores("v10", 2, 400),
        *make_scores("v1", 3, 200),
        *make_scores("😀", 4, 1),
    ]
    score_history += [row | {"risk_score": 0.0} for row in make_scores("ｚ", 4, 3)]
    score_overrides = [
        {},
        {},
        {"risk_score": NAN},
        {"risk_score": None},
        {"threshold_used": 1.5},
        {"transaction_id": None},
    ]
    score_overrides += [
        {"transaction_date": day(20)},
        {"transaction_date": None},
        {"transaction_id": 1},
    ]
    incoming_scores = [
        score_history[0],
        score_history[1] | {"risk_score": 0.7},
        *make_scores("v2", 0, 30),
        *make_scores("v2", 30, 5) * 3,
    ]
    for run_number, overrides in enumerate(score_overrides, 5):
        first, *rest = make_scores("v4", run_number, 20)
        incoming_scores += [first | overrides | {"lof_flag": True}, *rest]
    valid_alert_variants = [
        {},
        {"alert_type": "Velocity"},
        {"alert_type": ""},
        {"severity": 5},
        {"details": ' [1, "x"] '},
    ]
    details = [
        None,
        "",
        "null",
        '{"a": 1, "a": 2}',
        '{"a": 1} x',
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
    ]
    rows_to_delete = [
        row for row in fact_rows if row["transaction_date"] == day(2)
    ] + fact_rows[:9] * 2
    return {
        "model_scores": score_history,
        "anomaly_scores": [
            *make_scores("a1", 1, 500),
            *make_scores("a2", 1, 300),
            *make_scores("a1", 2, 201),
            *make_scores("a3", 3, 1),
        ],
        "incoming_scores": incoming_scores,
        "alerts": make_alerts(*valid_alert_variants),
        "incoming_alerts": make_alerts(
            *valid_alert_variants,
            *({"details": text} for text in details),
            *(
                {name: None}
                for name in (
                    "created_at",
                    "transaction_id",
                    "transaction_date",
                    "alert_type",
                    "severity",
                )
            ),
            {"severity": 0},
            {"severity": 6, "details": ""},
            {"transaction_date": day(20)},
        ),
        "deletion_requests": [
            *rows_to_delete,
            score(None),
            score(1),
            score(30, on=20),
            score(33, transaction_date=None),
        ],
    }


def _make_edge_case_payments(
    rng: random.Random, fact_rows: list[dict]
) -> dict[str, list[dict]]:
    tolerated_overrides = [
        {name: None}
        for name in ("customer_id", "amount", "class", "geo_area", "v2", "time_days")
    ]
    tolerated_overrides += [
        {"time_seconds": seconds}
        for seconds in (-0.0, -0.25, 86_399.9999996, -63_871_286_400.0, 2.5e11)
    ]
    tolerated_overrides += [
        {"v1": NAN},
        {"v1": INF},
        {"amount": None, "time_seconds": None},
        *[{}] * 12,
    ]
    invalid_overrides = [
        {"time_seconds": seconds}
        for seconds in (None, NAN, INF, 1e300, 251_666_611_200.0, -63_871_286_400.5)
    ]
    invalid_overrides += [
        {"amount": Decimal(-1)},
        {"class": 2},
        {"is_3ds": -1},
        {"is_tokenized": None},
        {"age": 121},
        {"age": 0},
    ]
    invalid_overrides += [
        {"transaction_type": "b2c"},
        {"transaction_type": None},
        {"customer_type": None},
        {"age": 2**31 - 1},
    ]
    rows = []
    for delivery_day, first_row_overrides in enumerate(
        [{}, {}, *invalid_overrides, {}], 10
    ):
        for overrides in [first_row_overrides, *tolerated_overrides]:
            template_row = rng.choice(fact_rows)
            valid_row = payment(
                10_000 - len(rows),
                int(rng.random() < 0.3),
                delivery_date=day(delivery_day),
                time_seconds=template_row["time_seconds"] + rng.choice([0, 0, 7]),
                customer_id=(
                    template_row["customer_id"]
                    if overrides is first_row_overrides
                    else rng.choice([template_row["customer_id"], 1, 77])
                ),
                amount=template_row["amount"],
                age=20 + delivery_day,
                geo_area=rng.choice(AREA_NAMES),
                v1=rng.random(),
                v3=None,
            )
            rows.append(valid_row | overrides)
    return {
        "raw_transactions": rows,
        "scoring_transactions": [*rows[::2], payment(1, geo_area="Unseen")],
    }


def _make_edge_case_csv_files() -> list[list[str]]:
    def make_line(**overrides) -> str:
        return csv_line(payment(**overrides))

    valid_overrides = [
        {"amount": text}
        for text in (
            " 1.5 ",
            "+2.",
            ".5",
            "1.5E2",
            "0.0000005",
            "0.0000004",
            "",
            "1e-30",
        )
    ]
    valid_overrides += [{"v1": text} for text in ("NaN", "-Infinity", "1e308")] + [
        {"age": " +30"},
        {"class": "01"},
    ]
    valid_overrides += [
        {"geo_area": name} for name in ("NA", " x ", 'Gate "2", East', "a\\", "😀", '"')
    ]
    invalid_amounts = (
        "1e12",
        "999999999999.9999995",
        "NaN",
        "1,250",
        "5 AED",
        " ",
        "1e999",
        "-1",
    )
    invalid_overrides = [{"amount": text} for text in invalid_amounts]
    invalid_overrides += [{"v1": text} for text in ("1d", "0x1p3", "1e999", "\t1")] + [
        {"age": "30.0"},
        {"age": "121"},
    ]
    invalid_overrides += [
        {"is_3ds": text}
        for text in ("2", "32768", " TRUE ", "f", "1.0", "Yes", "nan", "")
    ]
    invalid_overrides += [
        {"customer_id": "9223372036854775808"},
        {"transaction_type": "B2C "},
        {"time_seconds": "NaN"},
    ]
    reversed_columns = PAYMENT.names[::-1]
    return [
        [
            HEADER,
            *(make_line(**overrides) for overrides in valid_overrides),
            make_line(),
            make_line(),
        ],
        ["\ufeff" + HEADER + "\r", make_line(time_seconds=9e6) + "\r"],
        [HEADER],
        [""],
        [make_line(), make_line(), make_line(label=1)],
        [HEADER, make_line(), ""],
        [HEADER, make_line(), HEADER],
        [HEADER, make_line() + ",0", make_line()[:-2], make_line()],
        [
            csv_line(PAYMENT_HEADERS, reversed_columns),
            csv_line(payment(), reversed_columns),
        ],
        ['"Amount",memo,Amount,is_3DS', '1,"a,b",2,t', '"3","",4,""', "5"],
        ["Amount", "7", "", "\r"],
        *(
            [HEADER, make_line(), make_line(**overrides)]
            for overrides in invalid_overrides
        ),
    ]
