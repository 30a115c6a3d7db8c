"""Edge-case test data. All texts are synthetic and deliberately malformed."""

import csv
import io
import random
from datetime import datetime, timedelta

from labelmill.sources.tables import SCHEMAS
from tests.support import read_stored_rows, write_table

WORDS = (
    "i I m ve t nt im Im IM ive don Don dont DONT did Did didn you You Y Yve Youve was does should "
    "can cant won could would isnt don't DON’T it's It’s Sam's shouldn't've 'tis o'clock feel happy "
    "gloomy today ifeel ALOT myfriends madex MADEX madexes NA null x_y 3.14 1,000 ² éim "
    "İstanbul ΟΔΟΣ Straße ﬁne 雨天 \U0001d400 😊 e\u0301 &amp; @name #tag sooo"
).split()
SEPARATORS = (
    *[" "] * 14,
    *(
        "",
        "  ",
        "\t",
        "\n",
        "\r\n",
        "\r",
        "\x0b",
        "\x1f",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
    ),
    *(
        "\u200b",
        "\xad",
        "\x00",
        "\ufffd",
        "\u0301",
        "'",
        "’",
        "''",
        '"',
        "\\",
        "_",
        "-",
        "$",
        "#",
    ),
    *(".", ",", "?!", "...", ". .", ";", ":", "…"),
)
EDGE_TEXTS = (
    *(
        None,
        "",
        " ",
        " \t\n ",
        "NA",
        "#N/A N/A",
        '"',
        '""',
        "\r",
        "#x",
        "!!!",
        "'",
        "i  m",
        "DONT",
    ),
    *("x" * size for size in (14, 15, 100, 101, 299, 300, 301)),
    "x" * 298 + ",z",
    "😊" * 14,
    "im " * 5_000,
    "a'" * 5_000,
    " " * 5_000 + "." * 5_000 + "y" * 5_000,
)


def generate_edge_case_texts(count, seed=1):
    """Return ``count`` texts: ``EDGE_TEXTS`` followed by random combinations of words and separators."""
    rng = random.Random(seed)

    def generate_random_text():
        n_words = rng.randint(1, 14)
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n_words)
        )

    return [
        *EDGE_TEXTS,
        *(generate_random_text() for _ in range(count - len(EDGE_TEXTS))),
    ]


def csv_text(rows, line_ending="\n"):
    """Serialize rows to a CSV string, quoting every field that contains a CR or LF."""
    lines = []
    for row in rows:
        line = io.StringIO()
        csv.writer(line, lineterminator="\r\n").writerow(row)
        lines.append(line.getvalue().removesuffix("\r\n"))
    return "".join(line + line_ending for line in lines)


def generate_edge_case_rows():
    """Return edge-case rows for the large tables, with ids that do not collide with existing rows."""
    rng = random.Random(2)
    texts = generate_edge_case_texts(250)
    splits = ["train"] * 4 + ["validation", "test", "test", "other"]
    emotions = ["joy"] * 4 + ["fear", "anger", "Joy", "joy ", "ärger", None]
    ids = range(-len(texts), 0)
    base_time = datetime(2025, 3, 9, 12)
    delays = [
        None,
        *(timedelta(minutes=10, microseconds=n) for n in (0, 1)),
        timedelta(days=900),
    ]

    examples = [
        (
            key,
            rng.choice(splits),
            rng.choice([None, -1, -2]),
            text,
            rng.choice(emotions),
        )
        for key, text in zip(ids, texts)
    ]
    examples += [
        (-1001, "no text", -3, None, None),
        (-1002, "one length", -4, "twenty characters ok", "joy"),
        (-1003, "one length", -4, "twenty characters ok", "fear"),
        (-1004, "train", -5, "the only one of its class", "awe"),
    ]
    requests = [
        (
            key,
            None,
            (delay := rng.choice(delays)) and base_time - delay,
            base_time,
            text,
        )
        for key, text in zip(ids, texts)
    ]
    records = [(text, rng.choice(emotions)) for text in texts]
    files = [
        ("train", csv_text([("text", "emotion"), *records])),
        (
            "test",
            csv_text(
                [("a.b", "emotion", "Text", "text"), ("-1", "joy", "007", texts[40])],
                "\r\n",
            ),
        ),
        (
            "test",
            '\n\r\ntext,emotion\r\n\nonly a text, and,too many\nno class at all here\n"",\nx,joy,',
        ),
        ("only rejects", "sentence,emotion\nthis file has no text column,joy\n"),
        ("../no emotion", "text\nthis split has no class column\n \n"),
        ("validation", ""),
    ]
    predictions = [
        (
            -i,
            rng.choice([11, 11, 12, 99]),
            rng.choice([*ids[:80], -5000]),
            rng.choice([*emotions, "never true"]),
            rng.choice([None, float("nan"), 0.5, 0.5, 1.0]),
            base_time + timedelta(hours=rng.randint(0, 1)),
        )
        for i in range(1, 700)
    ]
    return {
        "examples": examples,
        "coded_examples": [
            (key, rng.choice(splits), text, rng.choice([0, 1, 2, 3, 4, 5, 6, -1, None]))
            for key, text in zip(ids, texts)
        ],
        "csv_files": [(-i, *file) for i, file in enumerate(files, start=1)],
        "text_requests": requests + requests[:60] + requests[40:41] * 100,
        "predictions": predictions,
        "masked_terms": [("İSTANBUL",), ("x_y",), ("feel\n",)],
    }


def write_edge_case_tables(output_dir, source_dir):
    """Copy the tables in ``source_dir`` to ``output_dir``, appending the edge-case rows."""
    edge_case_rows = generate_edge_case_rows()
    for name in SCHEMAS:
        source_rows = [
            tuple(row.values()) for row in read_stored_rows(source_dir, name)
        ]
        write_table(output_dir, name, source_rows + edge_case_rows.get(name, []))
