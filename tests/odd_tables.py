"""Small versions of all tables that cover edge cases.

All data is synthetic, including the file hashes and the deliberately corrupted JSON.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from callgram.execution import arrow_schema
from callgram.sources.tables import SCHEMAS
from tests import plain

CLASSES = ["adware", "trojan", "worm"]
CALLS = ["open", "read", "send", "close", "émit"]
TREE_TERMS = sorted(["", "open", "open read", "read", "send", "close", "émit"])
NET_TERMS = sorted(["open", "read", "read send", "send", "close"])
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)

EDGE_CASE_SEQUENCES = [
    None,
    "",
    " \t　",
    ",",
    "?only@@,_Zmangled",
    "?a,,_Zb",
    "?a, ,_Zb",
    "Open,?x,READ,_z, ?kept,_Z",
    "open read,open,read",
    'say "hi",back\\slash,line\nfeed,carriage\rreturn',
    "ÉMIT,İ,𝔛,Ｘ,\xa0open ",
    ",".join(["open", "read"] * 700),
]


def random_sequence(draw: random.Random) -> str:
    return ",".join(draw.choices(CALLS, k=draw.randint(1, 9)))


def import_lists(draw):
    rows = [
        (
            "share",
            f"VirusShare_{i:x}",
            random_sequence(draw),
            draw.choice(["Worm", "worm", "TROJAN"]),
        )
        for i in range(90)
    ]
    rows += [
        ("share", f"odd{i}", api, "Trojan") for i, api in enumerate(EDGE_CASE_SEQUENCES)
    ]
    rows += [("share", "VirusShare_1", "again", "adware")] * 60
    rows += [
        ("share", None, "open", "worm"),
        ("share", None, "read", None),
        ("share", "x", "?a,open", None),
    ]
    rows += [
        ("share", " VIRUSSHARE_virusshare_A\xa0", "open", "worm "),
        ("share", "", "open", ""),
    ]
    rows += [
        ("sample", name, "open", "worm")
        for name in ("1", " A\t", "A", None, "", "absent", "VirusShare_2")
    ]
    rows += [("other", "1", "open", "worm")]
    return [(3 * i - 20, *row) for i, row in enumerate(rows)]


def trace_lines(draw):
    rows = [(1, random_sequence(draw).replace(",", " ")) for _ in range(30)]
    rows += [
        (2, line)
        for line in (
            None,
            "open  read",
            "\xa0\t",
            "\topen\tread send\r",
            "",
            "?a _Zb",
            "a,b",
        )
    ]
    rows += [(3, "open"), (3, "open"), (4, "read"), (6, " ")]
    draw.shuffle(rows)
    return [(i**5 - 9, *row) for i, row in enumerate(rows)]


def trace_labels(draw):
    rows = [(1, draw.choice(["Adware", "worm", None])) for _ in range(30)]
    rows += [(2, "worm"), (2, None), (2, "Trojan"), (2, "worm"), (3, "worm"), (5, None)]
    return [(7 * i, *row) for i, row in enumerate(rows)]


def call_counts(_):
    return [
        ("plain", 2, 1, 0, 1),
        ("zeros", 0, 1, 0, 0),
        ("cut", 3, None, 1, None),
        ("negative", 3, None, -1, 0),
        ("cancels", 1, 1, -1, 0),
        (None, 1, 1, 1, 1),
        (None, 1, 1, 1, 1),
        ("twice", 1, 1, 0, 0),
        ("twice", 1, None, 0, 0),
        ("twice", 0, 1, 2, 0),
        ("once usable", 1, 1, 0, 0),
        ("once usable", 0, 1, 0, 0),
        ("two labels", 0, 1, 0, 5),
        ("unlabelled", 2**31 - 1, 1, 2**31 - 1, 0),
    ]


def count_labels(_):
    single_label_rows = [
        (name, "Worm")
        for name in (
            "plain",
            "PLAIN",
            "zeros",
            "cut",
            "twice",
            "once usable",
            None,
            None,
        )
    ]
    return [
        *single_label_rows,
        ("negative", None),
        ("two labels", None),
        ("two labels", "worm"),
        *[("stray", "worm")] * 2,
    ]


def corpus(draw):
    rows = [
        (random_sequence(draw), draw.choice(CLASSES), i % 3 == 0) for i in range(90)
    ]
    rows += [
        ("open,send", class_name, i % 4 == 0)
        for i, class_name in enumerate(CLASSES * 17)
    ]
    rows += [(api, "worm", i % 2 == 0) for i, api in enumerate(EDGE_CASE_SEQUENCES)]
    rows += [
        ("open", None, True),
        ("read", None, False),
        ("close", "only held out", True),
        ("send", "Worm", False),
    ]
    return [(i - 3, *row) for i, row in enumerate(rows)]


def random_tree(
    draw, tree_id: int, max_depth: int, use_probabilities: bool
) -> list[dict]:
    """Generate a random decision tree that may split on the same feature several times along a path."""
    nodes = []

    def build_subtree(remaining_depth: int) -> dict:
        node = {"tree": tree_id, "node": 2 * len(nodes)}
        nodes.append(node)
        if remaining_depth and draw.random() < 0.9:
            low = build_subtree(remaining_depth - 1)
            high = build_subtree(remaining_depth - 1)
            node |= {
                "feature": draw.randrange(len(TREE_TERMS)),
                "threshold": draw.choice([0.5, 1.0, 2.5]),
            }
            node |= {
                "low": low["node"],
                "high": high["node"],
                "cover": low["cover"] + high["cover"],
            }
        else:
            first, second = sorted(draw.randint(0, 64) / 64 for _ in range(2))
            scores = (
                [first, second - first, 1 - second]
                if use_probabilities
                else [draw.randint(-64, 64) / 64 for _ in CLASSES]
            )
            node |= {"cover": float(draw.randint(1, 9)), "scores": scores}
        return node

    build_subtree(max_depth)
    return nodes


def model_bundles(draw):
    def build_ensemble(use_probabilities):
        nodes = [
            node
            for i, depth in enumerate((4, 0, 5, 2))
            for node in random_tree(draw, 3 * i, depth, use_probabilities)
        ]
        return draw.sample(nodes, len(nodes))

    normal = np.random.default_rng(8).normal
    layers = [
        (normal(size=shape).tolist(), normal(size=shape[1]).tolist())
        for shape in ((5, 6), (6, 3))
    ]
    return [
        ("net", CLASSES, NET_TERMS, [0, 1, 0, 0, 2], [2, 3, 100, 1, 2], [], layers),
        ("forest", CLASSES, TREE_TERMS, [], [], build_ensemble(True), []),
        ("boosted", CLASSES, TREE_TERMS, [], [], build_ensemble(False), []),
    ]


def make_anchor_documents() -> list[str | None]:
    def make_document(*predicates, precision=0.9, coverage=0.25):
        return json.dumps(
            {
                "meta": {"params": {}},
                "data": {
                    "precision": precision,
                    "anchor": predicates,
                    "coverage": coverage,
                },
            }
        )

    valid_json = make_document("open > 0.00", "read <= 0.29", "read>0")
    return [
        valid_json,
        valid_json,
        make_document("open>=1", "send  ==\t1.", precision=1, coverage=None),
        make_document("close = 0", "send < .5", precision="0.95", coverage=[1]),
        make_document("open > 5000"),
        make_document("open > 1", "open < 1", precision=0.8),
        make_document(),
        make_document("0.00 < open <= 2.00"),
        make_document("Open > 0"),
        make_document("open read <= 1.00"),
        make_document(" <= 1"),
        make_document("open > 0", None),
        make_document(
            "open > -1",
            "open > 1.2.3",
            "open > .",
            "open",
            "open > 1\n",
            "open > ١",
            "open === 1",
            "a\nb > 1",
        ),
        valid_json[:-1],
        valid_json[:70],
        valid_json + "}",
        valid_json + " and more",
        f"[{valid_json}]",
        '{"data": {"anchor": "open > 0"}}',
        '{"data": {}}',
        "",
        None,
    ]


def make_counterfactual_documents(model: dict, api: str) -> list[str | None]:
    counts = plain.counts(api, model["terms"])

    def make_document(offsets, **overrides):
        cf_counts = counts + np.resize(offsets, len(counts))
        rounded = (
            np.trunc(cf_counts) if model["model"] == "boosted" else np.rint(cf_counts)
        )
        outputs = plain.outputs(model, rounded)
        probabilities = plain.probabilities(model, rounded)
        is_net = model["model"] == "net"
        vector = plain.scale(model, cf_counts) if is_net else cf_counts
        scores = outputs if is_net else probabilities
        computed_fields = {
            "X": [vector.tolist()],
            "class": int(probabilities.argmax()),
            "proba": [scores.tolist()],
        }
        return json.dumps({"data": {"cf": computed_fields | overrides, "id_proto": 1}})

    return [
        make_document([0.5, 1.5, 0, 2.75]),
        make_document([-1e-7, 0.2, 0]),
        make_document([-0.2, 0, -3.2]),
        make_document([1], **{"class": 7}),
        make_document([1], **{"class": 1.0}),
        make_document([1], proba=[[9.0, -9.0, 9.0]]),
        make_document([1], proba=[[0.5, None, 0.5]]),
        make_document([1], proba=[]),
        make_document([1], X=[[1.0]]),
        make_document([1], X=[[0] * len(counts)] * 2),
        make_document([1], X=[["1"] * len(counts)]),
        make_document([1], X=[[nan] * len(counts)]),
        make_document([1], X=[1] * len(counts)),
        make_document([1])[:-1],
        '{"data": {"cf": null}}',
        '{"data": {}}',
        '{"data": {"cf": {}}}',
        '{"data": {"cf": 3}}',
        '{"data": []}',
        "null",
        None,
        make_document([2, 0, 0]),
    ]


def explanation_files(_):
    sequences = {row["sample_id"]: row["api"] for row in table("corpus").to_pylist()}
    null_sequence_id = next(
        sample_id for sample_id, api in sequences.items() if api is None
    )
    rows = []
    for model in table("model_bundles").to_pylist():
        name = model["model"]
        for kind in ("strict", "general"):
            rows += [
                (name, kind, "worm", sample_id, BASE_TIMESTAMP, None)
                for sample_id in (0, 1)
            ]
            rows += [
                (name, kind, CLASSES[i // 2 % 3], i, BASE_TIMESTAMP, text)
                for i, text in enumerate(make_anchor_documents())
            ]
        n_documents = len(make_counterfactual_documents(model, ""))
        for sample_id in range(n_documents):
            documents = make_counterfactual_documents(model, sequences[sample_id])
            rows += [
                (
                    name,
                    "counterfactual",
                    "trojan",
                    sample_id,
                    BASE_TIMESTAMP,
                    documents[i],
                )
                for i in (-1, sample_id)
            ]
        rows += [
            (name, "counterfactual", "worm", sample_id, BASE_TIMESTAMP, documents[0])
            for sample_id in (9_999, null_sequence_id)
        ]
        rows += [(name, "other", "worm", 3, BASE_TIMESTAMP, "{}")]
    rows += [
        ("retired", "strict", "worm", 0, BASE_TIMESTAMP, make_anchor_documents()[0])
    ]
    rows += [("retired", "counterfactual", "worm", 0, BASE_TIMESTAMP, documents[0])]
    return [(2 * i, *row) for i, row in enumerate(rows)]


def attributions(draw):
    terms = [f"term{i}" for i in range(34)] + ["Term1", "𝔛" * 51, "Ｘ" * 50, ""]
    values = [None, nan, inf, -inf, 0.0, -0.0, 0.25, -0.25, 0.5, -1.0, 2.0]
    rows = [
        (
            run,
            instance,
            class_name,
            term,
            draw.choice([None, 0, 3]),
            draw.choice(values),
            draw.choice([0.5, 0.75]),
        )
        for run, n_instances in ((1, 6), (2, 1))
        for instance in range(n_instances)
        for class_name in CLASSES[: 1 + instance % 3]
        for term in draw.sample(terms, draw.choice([1, 15, 16, 38]))
    ]
    return [*rows, (3, 0, "worm", "term1", 1, -0.5, 0.0), *rows[::4]]


def fold_logits(draw):
    typical_logits = [[float(draw.randint(-2, 2)) for _ in range(8)] for _ in range(60)]
    edge_case_logits = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 9,
        [0.0] * 8,
        [-0.0] + [0.0] * 7,
        [1e300, -1e300] * 4,
    ]
    edge_case_logits += [[value] + [0.0] * 7 for value in (None, nan, inf, -inf, 800.0)]
    labels = [draw.randrange(5) for _ in typical_logits + edge_case_logits]
    labels[:3] = None, -1, 8
    rows = [
        (1 + (i % 9 == 8), i, i % 3, label, logits, BASE_TIMESTAMP + timedelta(hours=i))
        for i, (label, logits) in enumerate(
            zip(labels, typical_logits + edge_case_logits)
        )
    ]
    return [*rows, (3, 0, 0, None, typical_logits[0], BASE_TIMESTAMP), *rows[::5]]


def epoch_log(draw):
    curves = [
        [0.0] * 60,
        [None, nan, -1.0],
        [0.5] * 21,
        [0.5] * 20 + [0.6],
        [0.5] + [nan] * 20 + [0.9] + [0.9] * 55,
        [draw.choice([None, round(draw.random(), 1)]) for _ in range(120)],
    ]
    rows = [
        (fit_id, 1 + 3 * i, 1.0, score, BASE_TIMESTAMP)
        for fit_id, curve in enumerate(curves)
        for i, score in enumerate(curve)
    ]
    return rows + rows[::3]


def trials(draw):
    typical_scores = [[draw.randint(20, 28) / 32 for _ in range(5)] for _ in range(40)]
    edge_case_scores = [
        None,
        [],
        [None],
        [0.5, nan, 0.5, 0.5],
        [0.1] * 4 + [inf],
        [0.1] * 7,
        [0.95] * 5,
        [0.95 + 1e-13] * 5,
    ]
    states = ["COMPLETE"] * 5 + ["FAIL", "RUNNING", "complete"]
    rows = [(1, draw.choice(states), scores) for scores in typical_scores[:20]] + [
        (1, "COMPLETE", scores) for scores in edge_case_scores
    ]
    rows += [
        (draw.choice([1, 2]), "COMPLETE", scores) for scores in typical_scores[20:]
    ] + [(3, "FAIL", [0.5])]
    rows += [(4, "COMPLETE", [0.9])] * 5 + [(4, "COMPLETE", [0.1] * 5)]
    return [
        (
            2 * i,
            study,
            "forest",
            state,
            None if i % 7 == 0 else f'{{"max_depth": {i}}}',
            scores,
            BASE_TIMESTAMP,
        )
        for i, (study, state, scores) in enumerate(rows)
    ]


BUILDERS = (
    import_lists,
    trace_lines,
    trace_labels,
    call_counts,
    count_labels,
    corpus,
    model_bundles,
    explanation_files,
    attributions,
    fold_logits,
    epoch_log,
    trials,
)
TABLE_SCHEMAS = SCHEMAS | {
    "call_counts": "sha256 STRING, `open.file` INT, malware INT, `a b``c` INT, counts INT"
}


def table(name: str) -> pa.Table:
    """Build the named table, shuffling its rows so their order is independent of their IDs."""
    draw = random.Random(name)
    schema = arrow_schema(TABLE_SCHEMAS[name])
    rows = next(builder for builder in BUILDERS if builder.__name__ == name)(draw)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in draw.sample(rows, len(rows))], schema
    )


def write(output_dir, filled=tuple(TABLE_SCHEMAS)) -> str:
    """Write all tables to ``output_dir`` as Parquet. Tables not listed in ``filled`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            table(name).slice(0, None if name in filled else 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
