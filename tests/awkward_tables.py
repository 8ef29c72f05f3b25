"""Generate small edge-case input tables. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t \n",
    "?!... ---",
    "the of in",
    "In 2020, low-fat cafés didn't cut 3.5%.",
    "J. Doe: low-fat  diet, 25 g (B12)!",
    'TEA said "tea, not \\ teas"\r\nand\rpain ',
    "β-carotene x² ½ ٣ café it’s 緑茶 🎬 𝐀a b",
    'a--b a-.b -a- _x_ <br />it;is:so <b"r /> <unk>',
    "one two three four five six tea may ease pain a b c d e f g.",
    "leaves mice doses axes cans",
    "tea eases pain " * 400,
]
_FOODS = ["tea", "Tea", " tea ", "salt", "c++ (dried)", "", None, "a"]
_DISEASES = ["pain", "tea pain", "cough", "", None, "PAIN", "entity"]
_FLAGS = [
    (0, 1),
    (1, 0),
    (0, 0),
    (0, 1),
    (1, 1),
    (None, 1),
    (NAN, 1),
    (1, NAN),
    (0.5, 0.5),
    (2, 0),
    (-0.0, 1),
    (1, 0),
]
_VERBS = {(0, 1): "eases", (1, 0): "raises", (0, 0): "meets"}
_VALID_LABELED = ["good,positive", '"a, ""b""\nc",negative']
_LABELED = [
    *_VALID_LABELED,
    "",
    " ",
    ",",
    '"",x',
    '"cut,off',
    '"a"b,c',
    'a"b,c\\',
    "a,b,c",
    "one",
]
_ANNOTATIONS = [
    ",food_entity,disease_entity,sentence,disease_doid,is_cause,is_treat",
    '0,tea,pain,"Tea, yes",D:1,0.0,1',
    "0,,,,,,",
    "007, tea ,pain,null,D:1,-1.5,0",
    *(
        f"{row_id},tea,pain,x,D:1,{flag},0"
        for row_id, flag in [("", 1), ("-1", 1), ("9" * 19, 1), ("1\n", 1), ("٣", 1)]
    ),
    *(
        f"{'9' * 18},tea,pain,x,D:1,{flag},0"
        for flag in ["1", "1.", ".5", "1e0", "NaN", " 1"]
    ),
    "1,tea,pain,x,D:1,0",
]
_SPLIT_FILES = {
    "a/train.csv": [
        "sentence,label",
        *["Tea eases pain.,1"] * 40,
        ",0",
        "x,",
        "x,1.0",
        "x,1234567890",
        '"x,1',
        "",
    ],
    "a/valid.csv": ['"label",sentence', '2,"Salt, tea"', "tea,2"],
    "test.csv": ["sentence,label", "tea tea kale,0"],
    "b/test.csv": ["sentence;label", "tea,1"],
    "b/train.csv": ["label,label", "1,1"],
    "b/dev.csv": ["sentence,label", "tea,1"],
    "c/train.csv": [None, "tea,1"],
}
_MODEL_LINES = [
    "tea\tpositive:-1\tnegative:-2",
    "tea\tnegative:-0.5\tpositive:-2.5e-1 \r",
    "tea\tpositive:oops",
    "pain\tnegative:-9\tnegative:-.25",
    ":\ta:b:+1.\tpositive:-1E1",
    '"\tpositive:-3\tnegative:-3',
    *(
        "",
        " \t ",
        "salt",
        "salt\t:1",
        "salt\tpositive:1e999",
        "salt\tpositive:NaN",
        "salt\t\tpositive:1",
        "salt\tp:1d",
    ),
]
_LEXICON = [
    ("leaves", "noun", "leave"),
    ("leaves", "noun", "leaf"),
    ("leaves", "noun", "leaf"),
    ("axes", "noun", "axe"),
    ("axes", "noun", "ax"),
    ("mice", "noun", "mouse"),
    ("mouse", "noun", "rodent"),
    ("teas", "noun", "tea"),
    ("teas", "noun", "cha"),
    ("cans", "noun", "can"),
    ("is", "noun", "i"),
    ("eases", "verb", "ease"),
]
# Layer shapes of each stored network, for an embedding dimension of 4.
_NETWORKS = {
    "rnn": {"forward1": (3, 8), "output": (3, 4)},
    "stacked_rnn": {
        "forward1": (2, 7),
        "forward2": (3, 6),
        "forward3": (4, 8),
        "output": (3, 5),
    },
    "bi_rnn": {"forward1": (3, 8), "backward1": (3, 8), "output": (3, 7)},
    "lstm": {"forward1": (12, 8), "output": (3, 4)},
    "bi_lstm": {"forward1": (12, 8), "backward1": (12, 8), "output": (3, 7)},
}
_NETWORK_TERMS = ["<unk>", "<pad>", "tea", "pain", None, "tea", "eases", "salt", "leaf"]


def _timestamp_at(hours: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def _relation_sentences(rng: random.Random) -> list[tuple]:
    rows = []
    for i, flags in zip(range(96), cycle(_FLAGS)):
        food = rng.choice(_FOODS)
        disease = rng.choice(_DISEASES)
        default_text = f"In trial {i % 7}, {food} {_VERBS.get(flags, 'joins')} the {disease} of mice."
        text = EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)] if i < 39 else default_text
        rows.append(
            ((i - 9) ** 9, food, disease, text, rng.choice(["D:1", None]), *flags)
        )
    return rows


def _csv_records() -> list[tuple]:
    files = [("labeled", "l.csv", _LABELED), ("annotations", "a.csv", _ANNOTATIONS)]
    files += [("split", name, records) for name, records in _SPLIT_FILES.items()]
    rows = [
        (kind, name, *record)
        for kind, name, records in files
        for record in enumerate(records, 1)
    ]
    return [
        (record_id, *row) for record_id, row in enumerate(rows) if row[-1] is not None
    ]


def _network_weights() -> list[tuple]:
    rng = np.random.default_rng(0)
    vocab_size = len(_NETWORK_TERMS)
    networks = {
        name: {"embedding": (vocab_size, 4), **layers}
        for name, layers in _NETWORKS.items()
    }
    networks["bow"] = {"terms": (vocab_size, 2), "bias": (1, 2)}
    return [
        (
            model,
            tensor,
            row_no,
            _NETWORK_TERMS[row_no] if tensor in ("embedding", "terms") else None,
            row,
        )
        for model, shapes in networks.items()
        for tensor, shape in shapes.items()
        for row_no, row in enumerate(rng.normal(0, 0.5, shape).astype(np.float32))
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every input table as Parquet."""
    rng = random.Random(7)
    relation_rows = _relation_sentences(rng)
    texts = [row[3] for row in relation_rows]
    scores = [0.0, 0.0, 1.0, -2.5, 0.25, 3.0, 5000.0, -5000.0] * 3 + [None, NAN, INF]
    losses = [0.5, 0.5, 0.25, 0.75, None, NAN, INF, -INF]
    crowd_rows = [
        (sid, relation, rng.choice([-0.5, -0.1, 0.0, 0.7, None, NAN]), text)
        for sid, text in enumerate(texts[20:60])
        for relation in ("cause", "treat")
    ]
    incoming_rows = [
        (
            i % 40,
            *row[1:4],
            None if i % 9 == 0 else _timestamp_at(i * 3 - 0.1),
            _timestamp_at(500 - i * (-1) ** i),
        )
        for i, row in enumerate(relation_rows[:60])
    ]
    heldout_rows = [
        (
            sentence_id,
            model,
            *rng.choices(scores, k=3),
            _timestamp_at(rng.uniform(0, 72)),
        )
        for sentence_id in [row[0] for row in relation_rows[::2]] + [12345]
        for model in ("baseline", "candidate")
    ] + [(0, "broken", NAN, 0.0, 0.0, _timestamp_at(0))]
    log_rows = [
        (
            run_id,
            step,
            rng.choice(["lstm", None]),
            1 + step // 6,
            rng.choice(losses),
            rng.choice(losses),
            _timestamp_at(attempt),
        )
        for run_id in (1, 2, 2**40)
        for attempt in range(3)
        for step in rng.sample(range(1, 18), 10)
    ] + [(9, 3, "rnn", 1, NAN, None, _timestamp_at(0))]
    tagged_sentences = [
        None,
        [],
        [(None, "NOUN"), ("tea", None)],
        [("pain", "VERB"), ("pain", "NOUN"), ("Tea", "PROPN")],
    ]
    tagged_sentences += [
        [
            ("tea", "NOUN"),
            ("eases", "VERB"),
            ("the", "DET"),
            ("mice", "NOUN"),
            (".", "PUNCT"),
        ]
    ] * 12

    tables = {
        "relation_sentences": (
            "id food_entity disease_entity sentence disease_doid is_cause is_treat",
            relation_rows,
        ),
        "crowd_sentences": (
            "sid judged crowd sentence",
            crowd_rows + crowd_rows[:1] * 40,
        ),
        "reviews": (
            "review_id text label",
            zip(
                range(96),
                texts,
                cycle(
                    ["positive", "negative"] * 3 + ["mixed: a\tb", "", "Positive", None]
                ),
            ),
        ),
        "documents": (
            "doc_id text lang",
            zip(range(96), texts, cycle(["en", "de", "en", None, "EN"])),
        ),
        "csv_records": ("record_id kind file_name record_no record", _csv_records()),
        "incoming_sentences": (
            "sentence_id food_entity disease_entity sentence published_at received_at",
            incoming_rows + incoming_rows[5:6] * 30,
        ),
        "tagged_sentences": (
            "tagged_id tokens",
            enumerate(
                pairs and [{"token": token, "tag": tag} for token, tag in pairs]
                for pairs in tagged_sentences
            ),
        ),
        "heldout_outputs": (
            "id model score_cause score_treat score_neutral scored_at",
            heldout_rows + heldout_rows[:4] * 12,
        ),
        "training_log": (
            "run_id step network epoch train_loss valid_loss logged_at",
            rng.sample(log_rows * 2, len(log_rows) * 2),
        ),
        "stop_words": ("word", zip(["the", "of", "in", "in", "is", "can", "a"])),
        "lemma_lexicon": ("form pos lemma", _LEXICON),
        "count_model_lines": ("line_no line", enumerate(_MODEL_LINES, 1)),
        "network_weights": ("model tensor row_no term weights", _network_weights()),
    }
    for name, (columns, rows) in tables.items():
        pq.write_table(
            pa.table(list(map(list, zip(*rows, strict=True))), columns.split()),
            output_dir / f"{name}.parquet",
        )
