"""A small dataset of edge-case rows. All names, words and digests are synthetic test data."""

import random
from datetime import datetime

import pyarrow as pa

from tests.support import at, pack_words, sha

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _make_export_tables():
    def make_foreign_keys(*pairs):
        return [
            pair and {"column_name": pair[0], "referenced": pair[1]} for pair in pairs
        ]

    files = {
        "people.csv": (
            'id;"name";boss;team',
            make_foreign_keys(
                ("boss", "people.id"),
                ("team", "teams.id"),
                ("team", "teams.id"),
                ("nope", "teams.id"),
                None,
            ),
            [
                "1;Ada;1;10",
                '2;"B;o";1;10',
                '3;"say \\"hi\\" \\\\";2;20',
                "4;null;99;",
                "5;ada;4;10",
                "6;Adá;5;30",
            ]
            + [
                "7;Adá;6",
                "7;twin;1;10;surplus",
                "8;x;7;10",
                "",
                "   ",
                '9;"open;3;20',
                "id;name;boss;team",
            ],
        ),
        "teams.csv": (
            "id;lead;note",
            make_foreign_keys(
                ("lead", "people.id"), ("note", None), ("id", "nowhere.id")
            ),
            ["10;1;", '20;3;""', "30;5;", '40;6;"'],
        ),
        "pay [x] 100%.csv": (
            "who;team;amount",
            make_foreign_keys(("who", "people.id"), ("team", "teams.id")),
            [
                "1;10;1",
                "1;10;1",
                "01;50;1.0",
                " 1;40;2",
                "8;;3",
                "who;team;amount",
                "\t",
            ],
        ),
        "_täg:+.csv": (
            "team;\U0001f600;￿",
            None,
            ["10;10;a", "20;20;a", "30;30;a", f'40;40;"{"x" * 30_000}"'],
        ),
        "empty.csv": ("id;void", make_foreign_keys(("id", "people.id")), []),
        "commas.csv": ("a,b", [], ["1,2", "10"]),
        "OLD.CSV": ("id", make_foreign_keys(("id", "people.id")), ["77"]),
        "nested.csv/people.csv": ("id", None, ["78"]),
        "people.csv.bak": ("id", None, ["79"]),
    }
    file_rows = [
        (file_id, path, header, foreign_keys)
        for file_id, (path, (header, foreign_keys, _)) in enumerate(files.items())
    ]
    raw_lines = [
        (file_id, line)
        for file_id, (_, _, lines) in enumerate(files.values())
        for line in lines
    ] + [(99, "80")]
    line_rows = [
        (line_id, file_id, text, at(hours=line_id * 37 % 120))
        for line_id, (file_id, text) in enumerate(raw_lines)
    ]
    return {"export_files": file_rows, "export_lines": line_rows}


def _make_hint_records():
    def make_hints(alphabet, omitted_symbols):
        return [sha(alphabet.replace(symbol, "")[::-1]) for symbol in omitted_symbols]

    cases = [
        ("abcd", 3, sha("bab"), make_hints("abcd", "cd")),
        ("dcba", 3, sha("bab"), make_hints("abcd", "dcd") + [None, ""]),
        ("abce", 2, sha("ca"), make_hints("abcd", "d")),
        ("abcd", 3, sha("bab"), make_hints("abcd", "a")),
        (
            "abcd",
            3,
            sha("dad"),
            make_hints("abcd", "c") + [sha("cba").upper(), "junk", "junk"],
        ),
        ("abcd", 3, sha("bab").upper(), None),
        (
            "a \U0001f600山\n",
            4,
            sha(" \U0001f600\n "),
            make_hints("a \U0001f600山\n", "a山"),
        ),
        ("ab", 0, sha(""), make_hints("ab", "ab")),
        ("ab", 2, sha("aa"), make_hints("ab", "ab")),
        ("ab", 5000, sha("a" * 5000), make_hints("ab", "b")),
        ("a", 2, sha("aa"), [sha("")]),
        ("a", 3, sha("aaa"), []),
        ("abc", 2**31 - 1, sha("abc"), make_hints("abc", "c")),
        ("abc", 40, sha("abc"), ["junk"]),
        ("abcdefghijkl", 1, sha("a"), None),
        ("abca", 2, sha("ab"), make_hints("abc", "c")),
        ("", 0, sha(""), []),
        (None, 2, sha("ab"), make_hints("abc", "c")),
        ("abc", None, sha("ab"), make_hints("abc", "c")),
        ("abc", -1, sha("ab"), ["junk"]),
        ("abc", 2, None, make_hints("abc", "c")),
        ("abcdefghijklmnopqrstu", 400, sha("u"), []),
    ]
    holders = ["Ann", "", None, ' "Bo"; \\']
    records = [
        (i, holders[i % 4], *case, at(hours=i * 7 % 50)) for i, case in enumerate(cases)
    ]
    other_versions = [
        (0, "Cy", "xyz", 2, sha("zy"), make_hints("xyz", "x"), at(days=5)),
        (1, "Di", "xy", 1, sha("x"), [], at(days=-1)),
    ]
    return (
        other_versions[:1]
        + records
        + [records[1], records[4], records[4]]
        + other_versions[1:]
    )


def _make_search_tasks():
    cases = [
        ("xy", 2, sha("yx")),
        ("yx", 2, sha("yx")),
        ("xy", 2, sha("yx")),
        ("xyz", 3, sha("yx")),
        ("xy", 15, sha("y" * 15)),
        ("xy", 0, sha("")),
        ("q", 7, sha("q" * 7)),
        ("\U0001f600 é'\\", 3, sha("\U0001f600\\ ")),
        ("xy", 2, sha("xx").upper()),
        ("xy", 2, None),
        ("xy", 64, sha("x" * 64)),
        ("xyx", 2, sha("xy")),
        ("", 0, sha("")),
        (None, 1, sha("x")),
        ("xy", None, sha("x")),
        ("xy", -2, sha("x")),
        ("".join(map(chr, range(0x4E00, 0x4E00 + 300))), 1, sha("丐")),
    ]
    return [(i, *case, at(hours=i * 5 % 17)) for i, case in enumerate(cases)]


def _make_hint_files():
    hint = sha("ba")
    default_csv = f'h\n1;"A;\n\\"b";abc;2;{sha("ab")};{hint};;""\r\n\n x;;;\n2;;abc;2;{sha("cc")};{hint}\n3;C;abc;+2;d\n   '
    utf16_csv = f"4|'é^''| abc|2|{sha(' a')}\n-5|D|aa|-1|\n{2**63}|E|ab|1|d\n6|F||1|d\n7|G|''|1|''"
    return [
        (1, None, None, None, None, None, None, default_csv.encode()),
        (2, False, "UTF-16LE", "|", "'", "^", False, utf16_csv.encode("utf-16-le")),
        (3, True, "ISO-8859-1", ",", None, None, None, b""),
    ]


def _make_bitmap_tables():
    rng = random.Random(1)
    catalog = [(i, 1, 100 + i % 3) for i in range(14)]
    catalog += [
        (14, 2, 64),
        (15, 2, 65),
        (16, 2, 0),
        (17, None, 128),
        (18, None, 128),
        (19, 3, 900_000),
        (20, 3, 900_000),
    ]
    catalog += [(-i, 4, 64) for i in range(1, 13)]
    set_positions = {
        0: [1],
        1: [64],
        2: [0, 63, 64],
        3: [0, 63, 64],
        4: range(128),
        14: range(64),
        15: [0, 127],
        17: [1],
        18: [1],
    }
    set_positions |= {
        i: rng.sample(range(128), rng.choice([2, 5, 70])) for i in range(6, 14)
    }
    set_positions |= {
        19: [5, *range(262_000, 262_300), 800_000, 900_031],
        20: [262_144, 800_000],
    }
    set_positions |= {-i: [i * 5 % 13, i * 5 % 13 + 1] for i in range(1, 13)}
    marks = [(i, pos) for i, positions in set_positions.items() for pos in positions]
    marks += rng.sample(marks, 200) + [
        (0, None),
        (0, -1),
        (0, 128),
        (16, 0),
        (77, 3),
        (1, LONG_MAX),
        (1, LONG_MIN),
    ]

    target_bits = [(i, pos) for i in (2, 4, 5) for pos in (0, 7, 8, 63, 64, 127)] + [
        (19, pos) for pos in (5, 4096, 262_144)
    ]
    changes = []
    for _ in range(250):
        bitmap_id, pos = rng.choice(target_bits)
        op = rng.choices(
            ["set", "clear", "flip", "set_range", "clear_all", "SET", None],
            [3, 5, 9, 3, 0.5, 1, 1],
        )[0]
        changes.append(
            (bitmap_id, op, pos, pos + rng.choice([-1, 0, 1, 9, 64, 65, 121, 5000]))
        )
    changes += [
        (5, "set", None, None),
        (5, "flip", -1, None),
        (5, "set", 128, None),
        (5, "set_range", 3, None),
    ]
    changes += [
        (77, "set", 1, None),
        (16, "clear_all", None, None),
        (3, "clear_all", None, None),
    ]
    changes += [
        (20, "set_range", 262_000, 263_000),
        (20, "set_range", LONG_MIN, LONG_MAX),
        (6, "set_range", 0, 128),
    ]
    change_ids = rng.sample(range(-500, 500), len(changes))
    change_log = [
        (change_id, *change, at(minutes=30 * rng.randrange(100)))
        for change_id, change in zip(change_ids, changes)
    ]

    boundary_positions = [
        None,
        LONG_MIN,
        -64,
        -1,
        0,
        1,
        62,
        63,
        64,
        65,
        127,
        128,
        129,
        262_143,
        262_299,
        600_000,
        900_031,
        LONG_MAX,
    ]
    probes = [
        (i, pos)
        for i in (None, 77, 0, 2, 4, 5, 14, 15, 16, 19, 20)
        for pos in boundary_positions
    ] + target_bits * 20
    return {
        "bitmaps": catalog,
        "bit_marks": [(*mark, at(hours=rng.randrange(100))) for mark in marks],
        "bit_changes": change_log + rng.sample(change_log, 60),
        "bit_probes": [
            (i, *probe, at(minutes=30 * rng.randrange(-2, 102)))
            for i, probe in enumerate(probes)
        ],
    }


def _make_packed_sets():
    rng = random.Random(2)
    valid_values = [
        pack_words(),
        pack_words(0),
        pack_words(2),
        pack_words(0, 1),
        pack_words(2) + b"tail",
        pack_words(-1, LONG_MIN, LONG_MAX),
        pack_words(2**31 ^ 1234),
    ]
    valid_values += [
        pack_words(*(rng.choice([0, rng.getrandbits(63)]) for _ in range(9000)))
    ]
    malformed_values = [
        None,
        b"",
        b"\0\0",
        pack_words(5)[:-1],
        b"\xff\xff\xff\xff" + bytes(8),
        b"\x7f\xff\xff\xff" + bytes(8),
    ]
    rows = [("feed_00", value) for value in valid_values[:3] + malformed_values]
    rows += [
        (rng.choice(["feed_01", "FEED_00", "unknown", "", None]), value)
        for value in (valid_values + malformed_values) * 3
    ]
    return [(i, *row, at(hours=12 * rng.randrange(8))) for i, row in enumerate(rows)]


def _make_transfer_tables():
    rng = random.Random(3)
    block = rng.randbytes(10_024)
    values = [
        None,
        b"",
        b"\xff",
        block,
        block + b"!",
        block * 2,
        block * 2,
        ("é" * 12_000).encode()[1:],
        None,
        b"",
    ]
    receivers = ["north", "", "a/b=c", "007", "süd"]
    payloads = [
        (i, [None, "west"][i % 2], receivers[i % 5], value, at(hours=i * 7 % 10))
        for i, value in enumerate(values)
    ]

    chunk_events = [
        (1, 2, 3, b"\xfe", 5),
        (2, 0, 1, b"", 0),
        (3, 1, 4, b"b", 0),
        (4, 0, 2, b"\xc3", 1565),
        (5, 0, 0, b"x", 0),
        (6, 0, -1, b"x", 0),
        (7, 64, 200_000, b"x", 0),
        (8, 0, 2, b"a", 30),
        (8, 1, 2, b"b", 31),
        (1, 0, 3, block, 10),
        (3, 2, 4, None, 1),
        (3, 4, 4, b"e", 2),
        (9, 0, 1, b"one", 0),
        (9, 1, 2, b"two", 0),
        (10, 0, 1, None, 0),
        (4, 1, 2, b"\xa9", 1700),
        (1, 1, 3, block, 0),
        (8, -1, 2, b"early", 0),
    ]
    chunks = [
        (
            transfer_id,
            seq,
            n_chunks,
            "west",
            receivers[(transfer_id + seq) % 5],
            chunk,
            at(minutes=minutes),
        )
        for transfer_id, seq, n_chunks, chunk, minutes in chunk_events
    ]
    return {"payloads": payloads, "payload_chunks": chunks + chunks[:4] + chunks[10:11]}


def _make_warehouse_tables():
    ship_dates = [
        datetime(1995, 1, 31),
        datetime(1995, 2, 1, 0, 0, 0, 500_000),
        None,
        datetime(1995, 1, 31),
    ]
    tables = {
        "region": {"r_regionkey": pa.array([], pa.int32())},
        "nation": {
            "n_name": [
                "1",
                "2",
                "null",
                "1.0",
                "",
                "1995-01-31 00:00:00",
                "1995-02-01 00:00:00.5",
            ]
        },
        "customer": {
            "c_custkey": [1, 2, 3],
            "c_name": ["01", " 1", "+1"],
            "c_acctbal": [1.0, 1.0, None],
        },
        "supplier": {"s_acctbal": [0.0, -0.0], "s_name": ["-0.0", "0.0"]},
        "part": {"p_partkey": [1, 2, 3], "p_retailprice": [0.0, 0.0, 0.0]},
        "orders": {
            "o_orderkey": [1, 2, 3],
            "o_orderpriority": ["1-URGENT", "1-urgent", None],
        },
        "lineitem": {
            "l_orderkey": [1, 1, 2, 1],
            "l_partkey": [1, 2, 2, None],
            "l_shipdate": ship_dates,
        },
        "events": {
            "ts": [at(hours=hours) for hours in (1, 2, 3, 4, 5, 6, 26, 27, 50, 51)]
            + [None],
            "user_id": [
                -1,
                -1,
                LONG_MAX,
                LONG_MAX,
                LONG_MAX,
                LONG_MIN,
                63,
                63,
                None,
                5,
                5,
            ],
            "event_type": ["view", "purchase"] * 2
            + ["error", "VIEW", "view", "click", "view", None, "view"],
        },
    }
    return {name: pa.table(columns) for name, columns in tables.items()}


def make_edge_case_tables():
    return {
        **_make_export_tables(),
        **_make_bitmap_tables(),
        **_make_transfer_tables(),
        **_make_warehouse_tables(),
        "hint_files": _make_hint_files(),
        "hint_records": _make_hint_records(),
        "search_tasks": _make_search_tasks(),
        "packed_sets": _make_packed_sets(),
    }
