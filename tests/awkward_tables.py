"""Small edge-case test tables with ties, duplicates, skewed keys and malformed rows.

All data is synthetic, including the deliberately corrupted lines.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
START_TIME = datetime(2024, 2, 28, 22, tzinfo=UTC)

_VECTOR_TYPE = pa.list_(pa.float64())
_COLUMN_TYPES = {
    "n_variables": pa.int32(),
    "n_objectives": pa.int32(),
    "tour": pa.list_(pa.int32()),
    "violation": pa.float64(),
    **dict.fromkeys(
        ["objectives", "variables", "lower_limits", "upper_limits"], _VECTOR_TYPE
    ),
}
OBJECTIVE_COUNTS = {
    "line": 1,
    "plane": 2,
    "a cube/3": 3,
    "flat": 2,
    "wide": 5,
    "bare": 2,
}
_FORMULAS = [
    ("line", ["x1-x2-x3/2/x3"], []),
    ("plane", ["floor(x2*3-.5)", "-pow(x1 - 1, 2) * cos(x3)"], ["x2", "0.5-x1", "0"]),
    ("a cube/3", ["x1", "x2", "sqrt(x3)"], ["sin(9*x1)"]),
    ("bare", ["x1", "x2"], []),
    ("coded", ["x1/x2", "pow(x2,0.5)-x1"], ["x1-x2/10"]),
    (
        "disc",
        ["2+pow(x1-2,2)+pow(x2-1,2)", "9*x1-pow(x2-1,2)"],
        ["1-(x1*x1+x2*x2)/225", "(3*x2-x1)/10-1"],
    ),
    ("unknown", ["x1"], []),
]
_EXTRA_REFERENCE_POINTS = [
    ("disc", point)
    for point in ([10, 3], [100, -100], [220, -217], [1], [NAN, 0], None)
]
_RUN_PLAN = [
    *(
        (solver, "disc", 0, 7)
        for solver in ("NSGA-II", "SPEA2", "MOCell", "SMPSO", "GDE3", "GDE3", "gde3")
    ),
    *(
        ("GDE3", "disc", run_no, seed)
        for run_no, seed in ((10, -(2**63)), (2, 7), (3, None))
    ),
    *(
        ("SMPSO", problem, 0, 1)
        for problem in ("coded", "bare", "town", "unknown", None)
    ),
]


def write_tables(folder, seed=0):
    rng = random.Random(seed)
    files = _make_sequence_files(rng)
    tables = {
        "documents": ("doc_id text", enumerate(_make_texts())),
        "fasta_lines": ("file_name byte_offset line", _make_fasta_lines(files)),
        "read_lines": ("line_id line", enumerate(_make_reads(rng, files))),
        "posting_lines": ("line_id origin line", _with_ids(_make_postings(rng))),
        "traffic_lines": ("line_id received_at feed line", _make_traffic_lines(rng)),
        "sort_records": (
            "job_id side file_name record_pos rec_key rec_value",
            _make_sort_records(rng),
        ),
        "study_lines": ("file_path line_no line", _make_study_lines(rng)),
        "problems": (
            "problem encoding n_variables n_objectives lower_limits upper_limits sites weight_file",
            _make_problems(rng),
        ),
        "reference_points": (
            "ref_id problem objectives",
            _with_ids(_make_reference_points(rng)),
        ),
        "front_points": (
            "point_id algorithm problem run_no evaluations objectives",
            _with_ids(_make_fronts(rng)),
        ),
        "solutions": (
            "solution_id problem population_id variables objectives violation",
            _with_ids(_make_solutions(rng)),
        ),
        "trials": (
            "trial_id logged_at problem objectives violation",
            _make_trials(rng),
        ),
        "candidates": (
            "candidate_id problem batch_id variables tour bits",
            _with_ids(_make_candidates(rng)),
        ),
        "problem_formulas": (
            "problem objective_formulas constraint_formulas",
            _FORMULAS,
        ),
        "extra_reference_points": (
            "ref_id problem objectives",
            _with_ids(_EXTRA_REFERENCE_POINTS),
        ),
        "study_plan": ("algorithm problem run_no seed", _RUN_PLAN),
    }
    for name, (columns, rows) in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        arrays = {
            column: pa.array(values, _COLUMN_TYPES.get(column))
            for column, values in zip(columns.split(), zip(*rows))
        }
        pq.write_table(pa.table(arrays), f"{folder}/{name}.parquet")
    return str(folder)


def _with_ids(rows):
    return [(row_id, *row) for row_id, row in zip(count(2**40, 3), rows)]


def _make_texts():
    return [
        None,
        "",
        "\n",
        "world Hello World",
        "a  b\r\n\r\n  \r a b  \n",
        "Tab\tstays, É é\n\n",
        " lead",
        " lead",
    ]


def _random_bases(rng, length, alphabet="ACGT"):
    return "".join(rng.choices(alphabet, k=length))


def _make_sequence_files(rng):
    ragged_lines = [
        _random_bases(rng, rng.choice([0, 1, 1, 2, 3, 9]), "ACGTacgtN")
        for _ in range(120)
    ]
    return {
        "hot.fa": [
            ">one first",
            *ragged_lines,
            ">two\tsecond",
            ">two",
            _random_bases(rng, 700),
            *["N" * 70] * 5,
            "A" * 90,
        ],
        "no header.fa": [
            "ac",
            "gАС",
            "",
            "1 t😀",
            ">",
            _random_bases(rng, 60),
            "A" * 30,
            ";a comment",
        ],
        "_headers.fa": [">a", ">b"],
        "short.fa": ["A", "C"],
        "exact.fa": ["A", "C", "G"],
    }


def _make_fasta_lines(files):
    for name, lines in files.items():
        offset = 0
        for line in lines:
            yield name, offset, line
            offset += len(line.encode()) + 1


def _make_reads(rng, files):
    sequence = "".join(
        c
        for line in files["hot.fa"]
        if line[:1] != ">"
        for c in line
        if c in "ACGTacgt"
    )
    for _ in range(40):
        start = rng.randrange(len(sequence))
        yield f"chr{rng.randrange(3)} {sequence[start : start + rng.choice([20, 21, 22, 50, 300])]}{rng.choice('  T')}"
    yield from [
        f"c {'A' * 21}",
        f"c {'a' * 25}",
        f"c\t{sequence[-30:]}",
        f"c {sequence[-30:]}C",
        f" {sequence[:21]}",
    ]
    yield from [
        "",
        "alone",
        "ends ",
        "c  ACGT",
        "c AC",
        "c A😀Né extra",
        "c\x0bACGTA",
        "c \ufeffACG",
    ]


def _make_postings(rng):
    for origin in ("primary", "replica"):
        yield origin, "x\taaa:3:[Same.fa->5,1;same.fa->1"
        for _ in range(25):
            entries = ";".join(
                f"{rng.choice('fFgÉ')}-1->{rng.choice([0, 7, 10**17])},{rng.randrange(3)}"
                for _ in "ab"
            )
            yield origin, f"K\t{_random_bases(rng, 2, 'ACa')}:{rng.choice([4, 4, 9])}:[{entries}"
        for line in [
            "",
            "A\tA:1:[f->1]",
            "A A:1:[f->1",
            "A\tA:1:[f",
            "A\tA:1:[->1",
            f"A\tA:1:[f->{10**18}",
        ]:
            yield origin, line
    yield "primary", "A\tLONG:5000:[f->" + ",".join(map(str, range(5000)))
    yield "primary", "A\tA:1:[f->1\n"
    for _ in range(30):
        yield "delta", f" {_random_bases(rng, 2, 'ACaT')} : 1 :{rng.choice('fg')}-1 : {rng.choice(['0', '007', '7', '99'])}"
    for line in [
        "A:1: :4",
        "A:1:f",
        "A:1:f:4:",
        ":1:f:4",
        "A:1:f:4k",
        "A:1:f;g:4",
        "A:1:f:\t4",
        "aaa:1:same.fa:1",
    ]:
        yield "delta", line


def _make_traffic_lines(rng):
    def make_reading(tmc, event_time, speed, delay_seconds=0):
        return (
            event_time + timedelta(seconds=delay_seconds),
            f"{tmc}\t{event_time:%Y-%m-%d %H:%M:%S.%f}"[:-3] + f"\t{speed}",
        )

    lines = []
    for tmc, n_readings, minutes in [
        ("hot", 900, 600),
        ("gappy", 90, 1500),
        ("", 30, 60),
        ("Hot", 2, 9),
    ]:
        for _ in range(n_readings):
            event_time = START_TIME + timedelta(
                seconds=30 * rng.randrange(2 * minutes),
                milliseconds=rng.choice([0, 0, 0, 1]),
            )
            delay_seconds = rng.choice([0, 1, 30, 599, 600, 601, -600, -601, 20000])
            lines.append(
                make_reading(
                    tmc,
                    event_time,
                    rng.choice([-90, -1, 3, 40, "+07", "55\textra"]),
                    delay_seconds,
                )
            )
    for step, speed in enumerate(
        [2**31 - 1, 2**31 - 1, 2**31, "4.5", " 4", "", "\t\t", "\tx", "٣"]
    ):
        lines.append(
            make_reading("edge", START_TIME + timedelta(minutes=5 * step), speed)
        )
    for invalid_time in [
        "02-29 10:00:00.000",
        "13-01 10:00:00.000",
        "03-01 24:00:00.000",
        "03-01 10:00:00",
    ]:
        lines.append((START_TIME, f"edge\t2023-{invalid_time}\t5"))
    lines += [(START_TIME, None), (START_TIME, ""), (START_TIME, "tmc\ttime\tspeed")]
    rows = [
        (line_id, received_at, rng.choice(["a", None]), line)
        for line_id, (received_at, line) in enumerate(lines)
    ]
    return rows + rng.sample(rows, 40)


def byte_hash(data):
    value = 1
    for byte in data:
        value = (31 * value + (byte ^ 128) - 128) % 2**32
    return (value ^ 2**31) - 2**31


def _make_sort_records(rng):
    for job_id, size in enumerate([150, 20, 20, 20, 20]):
        keys = [
            bytes(rng.choices([0, 1, 127, 128, 255], k=rng.randrange(4)))
            for _ in range(size)
        ]
        records = [(key, rng.randbytes(rng.randrange(40))) for key in keys]
        yield from (
            (job_id, "input", "chunk", position, *record)
            for position, record in enumerate(records)
        )
        output_records = (
            records
            if job_id in (0, 2)
            else sorted(records) + [max(records)] * (2 if job_id == 3 else 0)
        )
        for position, (key, value) in enumerate(output_records):
            partition_id = (
                (byte_hash(key) & 0x7FFFFFFF) % 2 if job_id != 4 else position % 3
            )
            yield job_id, "output", f"part-{partition_id:05d}", position * position - 50, key, value
    yield 1, "output", "part-1", 0, b"a", b""
    yield 5, "input", "x", 0, b"", b""
    yield 6, "log", "part-00000", 0, b"", b""


def _make_study_lines(rng):
    files = {
        "s/data/hot/plane/HV": [round(rng.gauss(0.6, 0.1), 2) for _ in range(200)]
        + [9],
        "s/data/b/plane/HV": [round(rng.gauss(0.5, 0.1), 2) for _ in range(61)],
        "s/data/B/plane/HV": [
            "NaN",
            "",
            "0,5",
            "1e999",
            "1d",
            "0x1p3",
            " 0.5\t",
            ".25",
            "+1.E-1",
        ],
        "s/data/none/plane/HV": ["Infinity"],
        "s/data/a/plane/GD": [rng.random() for _ in range(9)],
        "s/data/b/plane/GD": [0.5 + rng.random() for _ in range(12)],
        "s/data/c/plane/GD": [0.75],
        "t/data/a/plane/GD": [1e9 + rng.randrange(8) for _ in range(8)],
        "t/data/a/line/IGD": [0.1] * 3,
        "t/data/b/line/IGD": [0.1] * 7,
        "t/data/a/line/hv": [1],
        "t/data//line/HV": [1],
        "t/data/a/plane/FUN.07": [
            "1 2",
            " 2.5E-4\t-3 ",
            "1",
            "1 NaN",
            "1 2 3",
            "1,5 2",
            "4 5",
        ],
        "t/data/a/plane/VAR.07": ["1 2 3", "1 2", "1 2 3"],
        "t/data/a/plane/FUN.7": ["8 9"],
        "t/data/a/unknown/FUN.1": ["1 2"],
        "t/data/a/plane/FUN.x": ["1 2"],
        "notes": ["1"],
    }
    return [
        (path, line_no, str(line))
        for path, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def _make_problems(rng):
    def make_sites(points):
        return [{"x": float(x), "y": float(y)} for x, y in points]

    lattice = "".join(
        f"{a / 11} {b / 11}\t{(11 - a - b) / 11} \r\n"
        for a in range(12)
        for b in range(12 - a)
    )
    weight_files = {
        "a cube/3": f"# weights\n1 0 0\n1 0\n{lattice}1 0 NaN",
        "plane": "0 1\n" * 12,
        "line": "1\n0",
    }
    for name, n_objectives in OBJECTIVE_COUNTS.items():
        yield name, "real", 3, n_objectives, None if name == "bare" else [0, -5, 2], [
            1,
            5,
            3,
        ], None, weight_files.get(name)
    for name, n_variables, n_objectives in [
        ("convex", 30, 2),
        ("broken", 30, 2),
        ("sphere", 12, 3),
    ]:
        yield name, "real", n_variables, n_objectives, [0] * n_variables, [
            1
        ] * n_variables, None, None
    yield "disc", "real", 2, 2, [-20, -20], [20, 20], None, None
    yield "wedge", "real", 2, 2, [0, 0], [1, 5], None, None
    yield "coded", "binary_real", 2, 2, [-12, 0.5], [12, 80], None, None
    yield "switches", "binary", 70, 1, None, None, None, None
    mast_locations = [(20 + 41 * (i % 7), 20 + 41 * (i // 7)) for i in range(49)]
    mast_locations += [(rng.uniform(-30, 320), rng.randrange(287)) for _ in range(21)]
    yield "masts", "site_choice", 70, 2, None, None, make_sites(mast_locations), None
    yield "town", "permutation", 4, 1, None, None, make_sites(
        [(0, 0), (2.5, 0), (2.5, 6), (0, 1.5)]
    ), None
    yield "nowhere", "permutation", 4, 1, None, None, None, None


def _point(rng, n_dims, distribution):
    """Sample a vector from a uniform cloud, a coarse grid with many ties, or a non-dominated surface."""
    if distribution == "grid":
        return [rng.choice([-1.0, -0.0, 0.0, 1.0, 2.0, 4.0]) for _ in range(n_dims)]
    point = [rng.random() for _ in range(n_dims)]
    return (
        point
        if distribution == "cloud" or n_dims == 1
        else [x / sum(point) for x in point]
    )


def _make_points(rng, n_dims, size, distribution):
    """Generate ``size`` points, about 15% of them duplicates of one vector, plus two malformed points."""
    duplicate = _point(rng, n_dims, distribution)
    points = [
        duplicate if rng.random() < 0.15 else _point(rng, n_dims, distribution)
        for _ in range(size)
    ]
    return points + rng.sample(
        [
            None,
            [],
            [0.0] * (n_dims + 1),
            [NAN] * n_dims,
            [-INF] * n_dims,
            [None] * n_dims,
        ],
        2,
    )


def _make_reference_points(rng):
    for problem, size in [("plane", 70), ("a cube/3", 30), ("wide", 8)]:
        yield from (
            (problem, point)
            for point in _make_points(rng, OBJECTIVE_COUNTS[problem], size, "surface")
        )
    yield from [("line", [0.25]), ("line", [0.75]), ("flat", [1, 2]), ("flat", [3, 2])]
    yield from [
        ("a cube/3", [1, 0.5, 0.125]),
        ("a cube/3", [1, 0.25, 1]),
        ("a cube/3", [0.5, 0.25, 1]),
    ]


def _make_fronts(rng):
    for problem, n_objectives in OBJECTIVE_COUNTS.items():
        for algorithm, run_no in [("a", 0), ("a", 1), ("a", 2), ("B", 0), ("B", 10)]:
            points = _make_points(
                rng,
                n_objectives,
                rng.choice([1, 2, 7]),
                rng.choice(["cloud", "grid", "surface"]),
            )
            for evaluations in range(100, 100 * rng.randint(2, 5), 100):
                yield from (
                    (algorithm, problem, run_no, evaluations, point) for point in points
                )
                points = rng.choice(
                    [points, points[1:] + [_point(rng, n_objectives, "grid")]]
                )
    yield from [
        ("a", "line", 5, 100, [0.25]),
        ("a", "line", 5, 200, None),
        ("a", "unknown", 0, 1, [1]),
    ]
    for problem in ("plane", "a cube/3"):
        points = _make_points(rng, OBJECTIVE_COUNTS[problem], 150, "surface")
        yield from (("hot", problem, 0, 100, point) for point in points[:70])
        yield from (("hot", problem, 0, 200, point) for point in points[20:])


def _violation(rng, distribution):
    return rng.choice(
        [0.0] * (40 if distribution == "surface" else 8)
        + [-0.0, 2.0, -1.0, -1.0, -rng.random(), None, NAN]
    )


def _make_solutions(rng):
    specs = [
        ("plane", 190, "surface"),
        ("a cube/3", 170, "surface"),
        ("plane", 150, "cloud"),
        ("a cube/3", 150, "grid"),
        ("plane", 1, "cloud"),
        ("plane", 2, "grid"),
        ("line", 7, "grid"),
        ("wide", 14, "cloud"),
        ("flat", 34, "grid"),
    ]
    for population_index, (problem, size, distribution) in enumerate(specs):
        for point in _make_points(rng, OBJECTIVE_COUNTS[problem], size, distribution):
            near_duplicate = [0.5 + 4e-11 * rng.randrange(6), 1e3, 0.0]
            variables = rng.choice(
                [_point(rng, 3, "cloud")] * 12
                + [near_duplicate] * 6
                + [None, [1.0], [NAN, 0, 0]]
            )
            yield problem, population_index % 5, variables, point, _violation(
                rng, distribution
            )
    yield from (("bare", 0, [i, 0, 0], [i % 9, i // 9], -1.0) for i in range(121))
    yield "bare", 1, [0, 0, 0], [1, 1], 0.0


def _make_trials(rng):
    specs = [
        ("plane", 200, "cloud"),
        ("plane", 30, "surface"),
        ("a cube/3", 190, "surface"),
        ("flat", 150, "grid"),
    ]
    specs += [("wide", 40, "cloud"), ("line", 1, "cloud"), ("bare", 90, "grid")]
    rows = [(None, [1, 2], 0.0), ("PLANE", [0, 0], 0.0)]
    for problem, size, distribution in specs:
        for point in _make_points(rng, OBJECTIVE_COUNTS[problem], size, distribution):
            rows.append(
                (
                    problem,
                    point,
                    (
                        rng.choice([-1.0, -2.0])
                        if problem == "bare"
                        else _violation(rng, distribution)
                    ),
                )
            )
    rows = _with_ids(
        (START_TIME + timedelta(hours=rng.randrange(40)), *row) for row in rows
    )
    return rows + rng.sample(rows, 30)


def _make_candidates(rng):
    for problem, n_variables in [
        ("convex", 30),
        ("broken", 30),
        ("sphere", 12),
        ("disc", 2),
        ("wedge", 2),
    ]:
        low, high = (-21, 21) if problem == "disc" else (0, 1)
        for i in range(130 if problem in ("disc", "convex") else 20):
            variables = [rng.uniform(low, high) for _ in range(n_variables)]
            yield problem, i // 120, variables, None, None
            if i % 3 == 0:
                yield problem, 0, [
                    variables[0] + rng.choice([0, 3e-11]),
                    *variables[1:],
                ], None, None
        for variables in [
            None,
            [0.5],
            [NAN] * n_variables,
            [None] * n_variables,
            [low] * n_variables,
            [high] * n_variables,
        ]:
            yield problem, 0, variables, None, None
    for problem, length, size in [
        ("coded", 60, 9),
        ("switches", 70, 60),
        ("masts", 70, 20),
    ]:
        bit_strings = [_random_bases(rng, length, "0111") for _ in range(size)]
        for bits in [
            *bit_strings,
            "0" * length,
            "1" * length,
            "1" * length + "\n",
            "2" * length,
            "",
            None,
            "01",
        ]:
            yield problem, 7, None, None, bits
    yield from (
        ("masts", 8, None, None, ("1" * n_selected).ljust(70, "0"))
        for n_selected in (45, 47, 47, 49)
    )
    tours = [
        [0, 1, 2, 3],
        [3, 2, 1, 0],
        [0, 2, 1, 3],
        [0, 1, 2],
        [0, 1, 2, 2],
        [0, 1, 2, 4],
        [0, 1, 2, None],
        [],
        None,
    ]
    yield from (
        (problem, 9, None, tour, None)
        for tour in tours
        for problem in ("town", "nowhere")
    )
    yield from [
        (None, 7, None, None, "10"),
        ("unknown", 0, [1, 2], None, None),
        ("bare", 0, [1, 2, 3], None, None),
    ]
