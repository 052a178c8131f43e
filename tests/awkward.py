"""A small edge-case dataset with nulls, ties, duplicates, look-alike IDs and one heavily skewed claim ID.

All data is synthetic, including the deliberately malformed lines.
"""

import json
from pathlib import Path
from random import Random

from tests.support import SCHEMAS, day, deliver

SKEWED_CLAIM_ID = "roster"

_LOOK_ALIKE_IDS = [
    "",
    " ",
    "c-1",
    "C 1",
    "C-1 ",
    "---",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f600",
    "\uff5e",
    None,
]
_NAMES = [
    "Oak",
    "oak",
    "Oak ",
    "Elm",
    "Ash|Fir",
    "(null)",
    "\uff5e",
    "\U0001f600",
    "",
    None,
]
_DATES = [
    "2024-06-30",
    "2024-07-01",
    "2025-5-31",
    "2025-06-30T23:00:00Z",
    " 2025-03-02 ",
    "2023",
    "2022-06",
]
_BAD_DATES = [
    "1900-01-01",
    "2031-01-01",
    "2024-02-30",
    "03/14/2024",
    "20240314",
    "",
    None,
]
_CHARGES = [
    "100",
    "100.00",
    "1e2",
    " 99.995 ",
    "250.10",
    "0.004",
    "-5",
    "$5",
    "9" * 20,
    None,
]
_PAYMENTS = [
    "100",
    "99.99",
    "99.98",
    "100.02",
    "50",
    "50.0",
    "-50",
    "-1.005",
    "0",
    "N/A",
    "",
    None,
]
_STATUSES = ["paid", "paid", "denied", "partial", "pending", "DENIED", "", None]
_NEW_VALUES = [1, -7, 2.5, True, "true", "", [], ["a"], {"claim_id": "inner"}, None]
_MALFORMED_LINES = [
    '{"claim_id":"cut',
    "END OF FILE",
    "[1]",
    "7",
    "null",
    "{} {}",
    '{"a":1},',
    "{'a':1}",
    " \t",
    "",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    claims = [_random_claim(rng) for _ in range(900)] + [
        _random_claim(rng, SKEWED_CLAIM_ID) for _ in range(40)
    ]
    eobs = [_random_eob(rng) for _ in range(1_200)] + [
        _random_eob(rng, SKEWED_CLAIM_ID) for _ in range(6_000)
    ]
    return {
        "raw_claims": _with_duplicates(rng, claims),
        "raw_eobs": _with_duplicates(rng, eobs),
        "landing_files": [
            _random_landing_file(rng, file_index) for file_index in range(40)
        ],
        "audit_log": _with_duplicates(
            rng, [_random_audit_event(rng, event_id) for event_id in range(200)]
        ),
        "tag_view_map": _rows(
            "tag_view_map",
            ("semantic_aging", "recon_exception_aging"),
            ("semantic_aging", "recon_exception_aging"),
            ("semantic_aging", "ar_aging_by_provider"),
            ("semantic_", "ar_aging_by_provider"),
            ("semantic_old", "retired_view"),
        ),
        "metric_requests": _rows(
            "metric_requests",
            (
                1,
                "claim_payment_variance",
                [],
                ["claim_count", "variance_rate", "claim_count"],
                None,
                None,
            ),
            (
                2,
                "claim_payment_variance",
                ["service_date"],
                ["total_paid"],
                "fiscal_year",
                "2025",
            ),
            (
                3,
                "claim_payment_variance",
                ["adjudication_status"],
                ["unreconciled_count"],
                "fiscal_year",
                "02025",
            ),
            (
                4,
                "recon_exception_aging",
                ["payer_name", "provider_organization"],
                ["exception_count"],
                None,
                "x",
            ),
            (
                5,
                "recon_exception_aging",
                ["payer_name", "payer_name"],
                ["avg_days_outstanding"],
                "payer_name",
                "",
            ),
            (
                6,
                "denial_rate_by_payer",
                [],
                ["total_claim_count", "denial_rate"],
                "payer_name",
                None,
            ),
            (7, "denial_rate_by_payer", ["Payer_Name"], ["denial_rate"], None, None),
            (
                8,
                "denial_rate_by_payer",
                ["payer_name"],
                ["denial_rate"],
                "provider_npi",
                "1",
            ),
            (9, "ar_aging_by_provider", ["payer_name"], [], None, None),
            (10, "no_such_view", [], ["net_ar"], None, None),
            (
                11,
                "ar_aging_by_provider",
                [],
                ["collection_rate", "open_claim_count"],
                "ar_aging_bucket",
                "120+",
            ),
        ),
    }


def write_folder(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table as two files."""
    for offset in range(2):
        deliver(
            data_dir, **{name: rows[offset::2] for name, rows in rows_by_table.items()}
        )
    return str(data_dir)


def _rows(table: str, *values: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in values]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _random_claim_id(rng: Random, num_ids: int) -> str | None:
    return (
        rng.choice(_LOOK_ALIKE_IDS)
        if rng.random() < 0.05
        else f"C-{rng.randrange(num_ids)}"
    )


def _random_date(rng: Random) -> str | None:
    recent_date = day(rng.randrange(-200, 200)).date().isoformat()
    return rng.choices(
        [recent_date, rng.choice(_DATES), rng.choice(_BAD_DATES)], [3, 5, 1]
    )[0]


def _random_lineage(rng: Random) -> dict:
    source_day = rng.choice([-400, 0, 30, 30.5, 60, 150.99, 151, 170])
    ingest_day = source_day + rng.choice([0, 0, 1, 1.01, 90])
    return {
        "_ingest_ts": day(ingest_day),
        "_source_ts": day(source_day),
        "_source_file": f"{source_day}-{rng.randrange(3)}",
    }


def _random_claim(rng: Random, claim_id: str | None = None) -> dict:
    return _random_lineage(rng) | {
        "claim_id": claim_id or _random_claim_id(rng, 450),
        "patient_id": rng.choice(["A", "B", "", None]),
        "provider_npi": rng.choice(
            ["1000000001", "1000000002", "1000000003", "1000000001\n", "12", "", None]
        ),
        "provider_organization": rng.choice(_NAMES),
        "payer_id": rng.choice(["P1", "P1", "p1", "", None]),
        "payer_name": rng.choice(_NAMES),
        "claim_type": rng.choice(["professional", "institutional", None]),
        "service_date": _random_date(rng),
        "submission_date": _random_date(rng),
        "billed_amount": rng.choice(_CHARGES[:5] * 3 + _CHARGES),
        "procedure_code": rng.choice(["X1", "X2", "", None]),
        "diagnosis_code": rng.choice(["D1", None]),
        "place_of_service": rng.choice(["11", "22", None]),
    }


def _random_eob(rng: Random, claim_id: str | None = None) -> dict:
    misformatted_id = f"c{rng.randrange(450)}" if rng.random() < 0.05 else None
    return _random_lineage(rng) | {
        "eob_id": (
            f"M{rng.randrange(9_000)}"
            if claim_id
            else rng.choice(["E1", "E1", "E2", "e1", "", None])
        ),
        "claim_id": claim_id or misformatted_id or _random_claim_id(rng, 550),
        "payer_id": rng.choice(["P1", "P1", "p1", "", None]),
        "payment_date": _random_date(rng),
        "paid_amount": rng.choice(_PAYMENTS),
        "denied_amount": rng.choice([None, None, "0", "50", "100", "-50", "x"]),
        "adjusted_amount": rng.choice([None, None, "0", "50"]),
        "adjudication_status": rng.choice(_STATUSES),
        "denial_reason_code": rng.choice(["R1", "R2", "", None]),
        "denial_reason_desc": rng.choice(
            ["short", "long\n" * 500, "long\n" * 500 + "!", None]
        ),
    }


def _random_landing_file(rng: Random, file_index: int) -> dict:
    feed = rng.choice(["claims", "claims", "eob", "eob", "Claims"])

    def generate_line() -> str:
        if rng.random() < 0.15:
            return rng.choice(_MALFORMED_LINES)
        record = _random_eob(rng) if feed == "eob" else _random_claim(rng)
        fields = {
            name: value
            for name, value in record.items()
            if name[0] != "_" and rng.random() < 0.95
        }
        extra_fields = (
            {"units": 3, "Units": 0.5, "never": None, "mixed": rng.choice(_NEW_VALUES)}
            if file_index % 3
            else {}
        )
        spoofed_lineage = {"_source_file": "elsewhere"} if file_index % 5 == 0 else {}
        return (
            json.dumps(fields | extra_fields | spoofed_lineage)
            .replace('"100.00"', "100.00")
            .replace('"1e2"', "1e2")
        )

    line_ending = rng.choice(["\n", "\r\n"])
    content = line_ending.join(
        generate_line() for _ in range(rng.randrange(25))
    ) + rng.choice(["", line_ending])
    modified_day = rng.choice([-500, 30, 200, 212, 230])
    return {
        "file_path": f"{feed}/{file_index}.json",
        "feed": feed,
        "modified_at": day(modified_day),
        "content": content,
    }


def _random_audit_event(rng: Random, event_id: int) -> dict:
    tag = rng.choice(
        [
            "semantic_aging",
            "semantic_",
            "semantic_old",
            "semantic_new",
            "semanticX",
            "Semantic_a",
            7,
        ]
    )
    securable = rng.choice(["t1", "T1", None])
    params = json.dumps(
        {"tag_key": tag, "tag_value": 'a"\u00e9', "securable_name": securable}
    )
    return {
        "event_id": event_id,
        "event_time": day(rng.choice([-1, 0, 0.001, 5, 90])),
        "action_name": rng.choice(
            ["createEntityTagAssignment", "CreateEntityTagAssignment"]
        ),
        "request_params": rng.choice(
            [params] * 6 + [params[:-1], f"{params} x", f"[{params}]", None]
        ),
    }
