"""Small test tables. All data, including the malformed lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallygrad.sources.tables import SCHEMAS
from tests.brute_force import hash_bucket

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

LANGUAGE_CODES = [("fr", 1, 0), ("de", 0, 2), ("ga", 2, 1)]
WORDS = [
    "a",
    "b",
    "B",
    "Aa",
    "BB",
    "cancer",
    "polygenelubricants",
    "x_1",
    "2024",
    "rare",
    "z" * 300,
]
FILE_NAMES = ["big.txt", "007", "a b+c%20=.txt", "Zürich [1].txt"]

EDGE_CASE_BODIES = [
    "",
    "!!! ...",
    "Don't re-use café",
    "a\tb\vB\fa",
    "a\u00a0b\u2003c \u0085\u2028😀",
    "  a  ",
    "only_once\u2028",
]
EDGE_CASE_LINES = [None, "", "no tab here", " ", "\t"]
EDGE_CASE_TOPICS = [
    "",
    "C13",
    "ACAT,ACAT",
    "X-BCAT;ACAT",
    "ACATS,acat",
    "éCAT",
    "BCATé",
]
EDGE_CASE_LANGUAGES = ["", "de,de", ",fr,", "DE", " fr", "xx,de"]
EDGE_CASE_RATING_LINES = [
    *[
        None,
        "",
        " ",
        "user,movie,rating",
        "1,2",
        "1,2,",
        "1;2;3",
        "1,2,3.5",
        "1,2,3,x",
        '"1",2,3',
        "1,2,٣",
        "1,2,3\x1c",
    ],
    *[
        " 1 ,\t+2,\v003\f",
        "1,2,3,4",
        "0,-1,0",
        "1,2,- 3",
        "1,2,3\u0085",
        "2,3," + "0" * 30 + "4",
    ],
    *[
        "-9223372036854775808,1,2",
        "1,2,9223372036854775808",
        "1,2,3,9223372036854775808",
    ],
]
COUNT_LINES = {
    "sound": [
        "Y=*\t3",
        "Y=ACAT\t2",
        "Y=ACAT,W=*\t5",
        "Y=ACAT,W=a\t2",
        "Y=ACAT,W=old\t3",
        "Y=E\t1",
        "Y=E,W=*\t0",
    ],
    "large": ["Y=*\t999999999999999", "Y=ACAT,W=a\t5000000000", "Y=acat\t007"],
    "damaged": [
        *[
            "Y=ACAT\t1",
            "Y=ACAT\t1",
            "Y=ACAT,W=*\t1",
            "Y=ACAT,W=a\t1",
            "Y=BCAT,W=b\t0",
            None,
            "",
            "Y=ACAT 4",
            "Y=\t1",
        ],
        *[
            "Y=*,W=a\t1",
            "Y=ACAT,W=\t1",
            "Y=ACAT\t",
            "Y=ACAT\t-1",
            "Y=ACAT\t1.5",
            "Y=ACAT\t1 ",
            "Y=ACAT\t" + "1" * 16,
        ],
    ],
}


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _TYPES[dtype]) for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties, extreme IDs and a hot key with at least a third of the rows."""
    rng = random.Random(seed)

    def random_timestamp() -> datetime | None:
        return rng.choice(
            [
                None,
                *[
                    datetime(2024, 3, 1, tzinfo=UTC)
                    + timedelta(hours=rng.randrange(72), microseconds=-1)
                ]
                * 9,
            ]
        )

    def make_line_rows(texts: list, with_timestamp: bool = False) -> list[tuple]:
        ids = rng.sample(range(-50, 10**12), len(texts))
        names = rng.choices(FILE_NAMES, [5, 2, 2, 1], k=len(texts))
        return [
            (
                i,
                name,
                rng.choice([2, 3, 7, 12]),
                *[random_timestamp()] * with_timestamp,
                text,
            )
            for i, name, text in zip(ids, names, texts)
        ]

    def make_corpus(size: int, labels: list[str], edge_case_labels: list[str]) -> list:
        def random_body(label_index: int) -> str:
            return " ".join(
                rng.choices(
                    WORDS + WORDS[label_index :: len(labels)] * 3, k=rng.randrange(1, 9)
                )
            )

        texts = [
            f"{labels[n % len(labels)]}\t{random_body(n % len(labels))}"
            for n in range(size)
        ]
        texts += [
            f"{field}\t{random_body(0)} unlabeled{n % 2}"
            for n, field in enumerate(edge_case_labels)
        ]
        return (
            texts
            + [f"{labels[0]}\t{text}" for text in EDGE_CASE_BODIES]
            + EDGE_CASE_LINES
            + [texts[0]] * (size // 2)
        )

    def random_vector() -> list[float]:
        return [rng.randrange(-16, 80) / 64 for _ in range(8)]

    users = [*range(-1, 24), 2**62]
    movies = [*range(0, 18), -(2**62)]
    user_movie_pairs = [
        (rng.choice([*users, None, *[3] * 9]), rng.choice([*movies, None, *[5] * 12]))
        for _ in range(600)
    ]
    shared_vector = random_vector()
    updates = [
        (
            n,
            rng.randrange(1, 4),
            *rng.choice([(rng.randrange(30), None), (None, rng.randrange(20))]),
            random_vector(),
        )
        for n in range(40)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 9,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("-inf")] + [0.0] * 7,
    ]
    topics = ["A1,ACAT", "BCAT", "ACAT,CCAT"]
    languages = ["de", "fr,de", "fr"]
    tables = {
        "news_lines": make_line_rows(
            make_corpus(30, topics, EDGE_CASE_TOPICS) + ["EMPTYCAT\t???"],
            with_timestamp=True,
        ),
        "news_test_lines": make_line_rows(
            make_corpus(9, topics, EDGE_CASE_TOPICS) + ["NEWCAT\tunseen words"],
            with_timestamp=True,
        ),
        "abstract_lines": make_line_rows(
            make_corpus(30, languages, EDGE_CASE_LANGUAGES)
        ),
        "abstract_test_lines": make_line_rows(
            make_corpus(12, languages, EDGE_CASE_LANGUAGES)
        ),
        "rating_lines": make_line_rows(
            [
                f"{rng.randrange(1, 15)},{rng.choice([2, 2, 3, 6, 9])},{rng.randrange(6)}"
                for _ in range(80)
            ]
            + EDGE_CASE_RATING_LINES
        ),
        "count_lines": [
            (rng.randrange(10**12), run, text)
            for run, texts in COUNT_LINES.items()
            for text in texts
        ],
        "documents": [
            (n, text, ["en", None, "", "de"][n % 4])
            for n, text in enumerate([None, *EDGE_CASE_BODIES, None, "a a", "a a"])
        ],
        "language_codes": LANGUAGE_CODES,
        "lr_weights": [
            (
                code,
                bucket_no,
                rng.choice([0, 12, -12, *range(-3, 4)]) * 0.75,
                rng.randrange(5),
            )
            for code in ("de", "fr")
            for bucket_no in sorted({hash_bucket(word) for word in WORDS[:-2]} | {1})
        ],
        "ratings": [
            (
                rating_id,
                *pair,
                rng.choice([None, 0, 10, *range(1, 6), *range(1, 6)]),
                random_timestamp(),
                rng.choice([1, 4, 5, 11]),
            )
            for rating_id, pair in zip(
                rng.sample(range(10**15), len(user_movie_pairs)), user_movie_pairs
            )
        ],
        "user_factors": [
            (
                n,
                (
                    [0.0] * 8
                    if n == 4
                    else shared_vector if n in (6, 7) else random_vector()
                ),
            )
            for n in [*range(-1, 9), *range(11, 22), 30]
        ],
        "movie_factors": [
            *[
                (n, random_vector())
                for n in [0, 1, 2, 3, 5, 10, 11, 12, 13, 14, 15, 25]
            ],
            *[
                (6, shared_vector),
                (7, [3 * x for x in shared_vector]),
                (8, shared_vector),
                (9, [0.0] * 8),
            ],
        ],
        "factor_updates": [
            *updates
            + updates[:5]
            + [(50, 9, 2, 2, random_vector()), (51, 9, None, None, random_vector())],
            *[(60 + n, 50, 1, None, vec) for n, vec in enumerate(invalid_vectors)],
        ],
    }
    sizes = dict(zip(FILE_NAMES, ([20, 25], [1], [500], [0, -3])))
    pass_rows = make_line_rows(make_corpus(12, languages, EDGE_CASE_LANGUAGES) * 3)
    return tables | {
        "abstract_pass_lines": [
            (i, name, rng.choice(sizes[name]), text) for i, name, _, text in pass_rows
        ]
    }


def degenerate_rows() -> dict[str, list[tuple]]:
    """Return tables with no usable training data and a few rows for inference."""
    return {
        "news_lines": [
            (1, "a.txt", 1, None, "C13\tno topic"),
            (2, "a.txt", 1, None, None),
        ],
        "news_test_lines": [(1, "a.txt", 1, None, "ACAT\tsome words")],
        "abstract_test_lines": [(1, "a.txt", 1, "xx\tsome words")],
        "language_codes": LANGUAGE_CODES,
        "ratings": [(1, 1, 1, 3, None, 1), (2, None, 1, None, None, 1)],
        "movie_factors": [(0, [1.0] * 8)],
    }
