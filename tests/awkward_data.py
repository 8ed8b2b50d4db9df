"""Small input tables with many edge-case values, key collisions and ties. All data is synthetic."""

import random
from datetime import date, timedelta

from permitlake.feeds import CLASSES, EXAMS, FEEDS, REGISTRY, FeedSpec
from tests.support import parse_utc_timestamp

LOADING_TIMES = [
    parse_utc_timestamp(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2025-01-31 23:59:59.999999",
        "2025-06-30 23:59:59.999999",
        "2025-07-01 00:00:00",
        "2025-12-31 23:30:00",
        "2026-01-01 00:00:00",
        "2026-03-01 02:00:00",
        "2027-05-05 12:00:00",
    )
]

# Maps each field to (typical values, edge-case values). Edge cases are sampled 20% of the time.
_FIELD_VALUES = {
    "class_type": (
        ["Teorica", "Practica"],
        [
            None,
            "",
            " ",
            "PRÁCTICA",
            "Teórica",
            "Teo\N{COMBINING ACUTE ACCENT}rica",
            "teorica virtual",
            "a|b",
            "\N{NO-BREAK SPACE}Practica",
            "\N{AUTOMOBILE}",
            "\N{FULLWIDTH TILDE}",
            "nan",
            "NONE",
        ],
    ),
    "class_hours": (
        ["1", "2", "3"],
        [
            None,
            "",
            "2.0",
            "+1",
            "-2",
            "1e1",
            "1.5",
            "2h",
            " 3\t",
            "2147483647",
            "-2147483648",
            "2147483648",
            "4.",
        ],
    ),
    "instructor": (
        ["Cuenta Aula Norte", "Cuenta Aula Norte", "Mirava Toledano", "Ana Paz"],
        [
            None,
            "",
            "mirava  TOLEDANO",
            "Miráva Toledano",
            "Mirava Toledan",
            "Mirava Toledani",
            "Mirav Toledani",
            "Ana Pas",
            "\to'neil DE-la cruz\t",
            'Ruiz, "Pepe"',
            "None",
            "nota: " + "lorem ipsum " * 20,
        ],
    ),
    "exam_type": (
        ["Medico", "Psicologico", "Coordinacion"],
        [None, "", "Médico", " MEDICO ", "Psicológico", "Visual", "x|2025-01-01"],
    ),
    "exam_result": (
        ["Aprobado"],
        [None, "Reprobado", "Reprobado", " APROBADA", "Aprobada", "aprobado "],
    ),
    "licence_status": (
        ["Activa", "Activa", "Suspendida"],
        [
            None,
            "",
            " ACTIVA ",
            "Activo",
            "ALL",
            'en "trámite",\r\nver\rnota\n2',
            "c:\\x\\",
            "#1",
        ],
    ),
    "event_date": (
        ["2025-03-01", "2025-03-01", "2025-03-02", "2025-03-03"],
        [
            None,
            " ",
            "03/01/2025",
            "2025-03-02T23:59:59",
            "2025-03-01 24:00:00",
            "2025-02-30",
            "2025",
            "1677-12-31",
            "1678-01-01",
            "2261-12-31",
            "2023-02-28",
            "2024-02-28",
            "2024-02-29",
            "2024-03-01",
            "2025-02-28",
            "2024-10-31",
            "2024-12-31",
            "2025-01-29",
            "2025-01-30",
            "2026-03-01",
            "2026-03-31",
            "2026-04-02",
        ],
    ),
}
_EDGE_CASE_IDS = [
    None,
    "",
    "abc",
    "-1",
    "+7",
    "1.0",
    "007",
    " 7\t",
    "0",
    "9223372036854775807",
    "9223372036854775808",
    "７",
]


def _fields(spec: FeedSpec, rng: random.Random) -> list[str | None]:
    first_id = 1 + 15 * FEEDS.index(spec)
    subject_ids = ["9999999999"] * 15 + [
        str(subject_id) for subject_id in range(first_id, first_id + 70)
    ]
    values = {**_FIELD_VALUES, "subject_id": (subject_ids, _EDGE_CASE_IDS)}
    return [rng.choice(values[name][rng.random() < 0.2]) for name in spec.fields]


def _number_with_duplicates(records: list[list], rng: random.Random) -> list[tuple]:
    """Add duplicates, then assign random load times and non-contiguous sequence numbers unrelated to load order."""
    with_duplicates = records + rng.choices(records, k=len(records) // 8)
    row_seqs = rng.sample(range(-1_000, 100_000), len(with_duplicates))
    return [
        (seq, rng.choice(LOADING_TIMES), *row)
        for seq, row in zip(row_seqs, with_duplicates, strict=True)
    ]


def _generate_csv_text(spec: FeedSpec, rng: random.Random) -> str:
    def format_cell(value: str | None) -> str:
        text = (
            rng.choice(["", "NA", "null"]) if value is None else value.replace("\n", "")
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.1
            else text
        )

    header = [
        *spec.fields,
        *rng.choices(["branch", "Branch", "a.b, c", "instructor"], k=rng.randrange(4)),
    ]
    rng.shuffle(header)
    lines = [",".join(map(format_cell, header))]
    for _ in range(rng.randrange(60)):
        record = dict(zip(spec.fields, _fields(spec, rng), strict=True))
        cells = [
            format_cell(record.get(name, rng.choice([" north ", "x,y", None])))
            for name in header
        ]
        line = ",".join(rng.choice([cells] * 10 + [cells[:-1], [*cells, ""]]))
        lines += rng.choice([[line]] * 8 + [[line, line], ["", line, " \t"]])
    line_end = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}", " \n"])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )


def _generate_files(rng: random.Random) -> list[tuple]:
    contents = [(spec.name, _generate_csv_text(spec, rng)) for spec in FEEDS * 6]
    contents += contents[:3] + [
        ("classes", ""),
        ("classes", ""),
        ("exams", "\N{BYTE ORDER MARK}"),
        ("exams", " \n\t\r\n "),
        ("exams", "subject_id,exam_type,exam_result,event_date"),
        ("exams", contents[0][1]),
        ("registry", "subject_id;licence_status;event_date\n1;Activa;2025-03-01\n"),
        ("registry", "Subject_id, licence_status,event_date,\n1,Activa,2025-03-01\n"),
        *((feed, contents[0][1]) for feed in ("unsorted", "Classes", "", "../_x y+%")),
    ]
    file_names = [
        "a.csv",
        "b (copy) [1].csv",
        "_hidden",
        "../up/one:two*.csv.gz",
        "",
        "ñ" * 300,
    ]
    return [
        (file_id, feed, rng.choice(file_names), rng.choice(LOADING_TIMES), text)
        for file_id, (feed, text) in enumerate(contents, start=-2)
    ]


def _generate_rules() -> list[tuple]:
    rules = [
        ("classes", "instructor", "not_null", None, None, None, None, None, 0.5),
        ("classes", "class_hours", "valid_id", None, None, None, None, None, None),
        ("exams", "subject_id", "valid_id", None, None, None, None, None, 0.01),
        (
            "exams",
            "exam_type",
            "one_of",
            ["medico", None, "Visual", ""],
            None,
            None,
            None,
            None,
            0.9,
        ),
        ("exams", "exam_result", "one_of", None, None, None, None, None, 1.0),
        ("classes", "class_hours", "number_between", None, 1, 2, None, None, 0.0),
        ("classes", "class_hours", "number_between", None, 2, 1, None, None, 0.0),
        ("classes", "subject_id", "number_between", None, None, None, None, None, -1.0),
        (
            "registry",
            "event_date",
            "date_between",
            None,
            None,
            None,
            date(2025, 3, 1),
            date(2025, 3, 2),
            0.4,
        ),
        ("registry", "event_date", "date_between", None, None, None, None, None, 0.4),
        ("registry", "instructor", "not_null", None, None, None, None, None, 0.0),
        ("Classes", "instructor", "not_null", None, None, None, None, None, 0.0),
        ("classes", "instructor", "NOT_NULL", None, None, None, None, None, 0.0),
        (None,) * 9,
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    classes, exams, registry = (
        [_fields(spec, rng) for _ in range(size)]
        for spec, size in ((CLASSES, 450), (EXAMS, 450), (REGISTRY, 250))
    )
    reviews = [
        (
            review_id,
            _fields(EXAMS, rng)[0],
            parse_utc_timestamp("2025-10-01") + timedelta(rng.randrange(-2, 2)),
            rng.choice([True, False, False, None]),
        )
        for review_id in range(80)
    ]
    return {
        "class_feed": _number_with_duplicates(classes, rng),
        "exam_feed": _number_with_duplicates(exams, rng),
        "exam_reload": _number_with_duplicates(
            exams[80:] + [_fields(EXAMS, rng) for _ in range(60)], rng
        ),
        "registry_feed": _number_with_duplicates(registry, rng),
        "feed_files": _generate_files(rng),
        "case_reviews": reviews + reviews[:5],
        "alert_policies": [
            (1, None, None, None),
            (2, "x", 0, 0),
            (3, "x", -(2**31), -(2**31)),
            (4, "y", 2**31 - 1, 2**31 - 1),
            (5, "y", 2, 1),
            (6, "y", 2, 1),
        ],
        "quality_rules": _generate_rules(),
    }
