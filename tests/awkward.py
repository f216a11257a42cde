"""Small edge-case tables with frequent nulls, duplicates, ties, skewed keys and malformed text."""

import random
from datetime import date, datetime, time, timedelta

from stowage.jobs.dumps import HEADER
from tests import tables

DAYS = [
    date(2017, 2, 8) + timedelta(days=offset)
    for offset in range(24)
    if offset not in (3, 4, 16)
]
INSTANCES = ["GLOBAL", "GLOBAL", "GLOBAL", "PHYS01", "PHYS02", "PHYS03"]
SITES = [
    *(
        "T0_A_MSS",
        "T1_A_MSS",
        "T1_A_Buffer",
        "T1_A_Export",
        "T1_A_Disk",
        "T1_MSS_B",
        "T1_B_mss",
        "T1_B_Buffer ",
    ),
    *(
        "T2_A",
        "t2_a",
        "T2_B",
        "T2_C",
        'T2_,"q"',
        "T3_Å",
        "T3_a.b`c",
        "T3_\U0001d518",
        "T3_Ａ",
        "campaign",
        "",
    ),
]
NAMES = [
    *(
        f"/p{n % 9}/Thaw1{n % 7}-Redo/{tier}"
        for n, tier in enumerate(["RAW", "SUMMARY", "COMPACT", "USER"] * 6)
    ),
    *(
        "/p1_test/Thaw15/SUMMARY",
        "/backfill/Thaw16/COMPACT",
        "/solo/alone/RAW",
        "/p2/Été/raw",
        "/p3/Thaw12/RAW ",
    ),
    *(
        '/a,"b"/c,"d"/RAW',
        "/p4//RAW",
        "/p5/short",
        "p6/no/slash",
        "/p7/open/",
        "//bare/RAW",
        "/p8/long/RAW/extra",
    ),
    *(
        "",
        "/",
        "word",
        "null",
        " /p\\/back\\slash/\tRAW",
        "/line\nbreak/c\r\nd/RAW\n",
        "/" + "x" * 1200 + "/wide/RAW",
    ),
]
SIZES = [0, 0, 1, 1, 5, 5, 100, 1280, 10**9, 25 * 10**10, 5 * 10**12, 3 * 10**14 + 1]
TIMES = [
    0,
    -5,
    1_400_000_000,
    1_427_846_399,
    1_427_846_400,
    1_467_331_199,
    1_467_331_200,
    1_488_239_999,
    1_488_326_400,
]

# Synthetic dump lines, most of them intentionally malformed.
LINES = [
    *(
        "",
        " ",
        HEADER,
        HEADER + " ",
        HEADER.upper(),
        f"a,b,c,1,2,3{HEADER}",
        "a,b,c,1,2,3",
        ",,,,,",
        "a;b;c;1;2;3",
    ),
    *(
        '"a,""x""",b,"",null,"null","007"',
        'a,"b,c,1,2,3',
        'a,b"x,c,1,2,3',
        '"a"x,b,c,1,2,3',
    ),
    *("a,b,c,1,2", "a,b,c,1,2,3,", "a,b,c,1,2,3,4"),
    *(
        "a,b,c,1.2E9,2,3",
        "a,b,c,-1,2,3",
        "a,b,c, 1,2,3",
        "a,b,c,١,2,3",
        "a,b,c,NULL,2,3",
        " a ,NULL,null,1,2,3",
    ),
    *(
        f"a,b,c,{'9' * 18},2,3",
        f"a,b,c,{'9' * 19},2,3",
        '"' + 'é""' * 4000 + '",b,c,1,2,3',
        '"""",\\,#,1,2,"3"""',
    ),
]


def _generate_replica_rows(rng, maybe_null):
    """Generate daily replica snapshots in which replicas occasionally disappear, reappear, move or change size.

    A single hot key accounts for a third of all rows.
    """
    rows = []
    for replica_index in range(160):
        name = rng.choice(NAMES)
        block_name, site, size = (
            f"{name}#{replica_index % 3}",
            rng.choice(SITES),
            rng.choice(SIZES),
        )
        created = rng.choice(TIMES) + rng.choice([0, 0, 60])
        for day in DAYS:
            site = rng.choice(SITES) if rng.random() < 0.05 else site
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                size = rng.choice(SIZES) if rng.random() < 0.1 else size
                delay = timedelta(seconds=rng.choice([0, 0, 0, 1, 300_000]))
                loaded_at = datetime.combine(day, time(23, 59, 59)) + delay
                overrides = {
                    "created": maybe_null(created),
                    "groupid": rng.choice([None, 1, 1, 2]),
                    "loaded_at": loaded_at,
                }
                rows.append(
                    tables.replica(
                        maybe_null(site),
                        maybe_null(name),
                        maybe_null(block_name),
                        maybe_null(size),
                        day,
                        **overrides,
                    )
                )
    rows.append(tables.replica(site=None, day=DAYS[-1] + timedelta(days=2)))
    rows.append(tables.replica("T2_B", "/p/unsized/RAW", "unsized#0", None))
    rows.append(tables.replica("T2_C", "/p/huge/RAW", "huge#0", 2**53 + 1))
    return (
        rows
        + rng.sample(rows, 50)
        + [tables.replica("T2_A", NAMES[0], f"{NAMES[0]}#0", 7)] * (len(rows) // 2)
    )


def _catalog(rng, maybe_null):
    rows = []
    for inst in sorted(set(INSTANCES)):
        access_types = rng.sample(
            ["VALID", "VALID", "VALID", "Valid", "INVALID", "DELETED", "DEPRECATED"], 7
        )
        rows += [
            tables.access_type(type_id, access_type, inst)
            for type_id, access_type in enumerate(access_types)
        ]
        for dataset_id in range(60 if inst == "GLOBAL" else 12):
            release = rng.choice(["REL_6_1", "REL_6_2", "RELX6_1", None])
            overrides = {
                "era": maybe_null("Thaw15"),
                "release": release,
                "created": maybe_null(rng.choice(TIMES)),
            }
            rows.append(
                tables.dataset(
                    dataset_id,
                    maybe_null(rng.choice(NAMES)),
                    inst,
                    maybe_null(rng.randrange(8)),
                    **overrides,
                )
            )
    dataset_names = {
        (row["inst"], row["dataset_id"]): row["dataset"]
        for _, row in rows
        if "dataset" in row
    }

    for inst, block_id in sorted(
        {(rng.choice(INSTANCES), rng.randrange(120)) for _ in range(300)}
    ):
        dataset_id = rng.randrange(62 if inst == "GLOBAL" else 13)
        overrides = {
            "block_name": maybe_null(
                f"{dataset_names.get((inst, dataset_id))}#{rng.randrange(4)}"
            ),
            "declared_files": maybe_null(rng.randrange(4)),
            "declared_bytes": maybe_null(rng.choice(SIZES)),
            "created": maybe_null(rng.choice(TIMES)),
        }
        rows.append(tables.block(block_id, maybe_null(dataset_id), inst, **overrides))

    for inst, file_id in sorted(
        {(rng.choice(INSTANCES), rng.randrange(600)) for _ in range(900)}
    ):
        dataset_id, block_id = rng.choice(
            [(0, 0), *[(rng.randrange(62), rng.randrange(120))] * 2]
        )
        overrides = {
            "block_id": maybe_null(block_id),
            "file_name": maybe_null(f"/vault/{rng.randrange(500)}"),
            "events": maybe_null(rng.choice([0, 1, 3, 1000])),
            "created": maybe_null(
                rng.choice(TIMES) + rng.choice([0, 1, 21_600, 43_201, 64_801, 90_000])
            ),
        }
        row = tables.file(
            file_id,
            maybe_null(dataset_id),
            maybe_null(rng.choice(SIZES)),
            inst,
            **overrides,
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])

    null_size_rows = [
        tables.access_type(99),
        tables.dataset(999, "/p/unsized/RAW", "GLOBAL", 99),
        tables.file(999, 999, None),
    ]
    return rows + null_size_rows


def _generate_storage_rows(rng):
    folders = [
        "/a",
        "/a/b",
        "/a/b_old",
        "/a//b",
        "/c%",
        "/c_",
        "/é x/" + "d/" * 30 + "e",
        "",
        "/",
    ]
    streams = [
        ("A", "/a"),
        ("B", "/a/b"),
        ("B again", "/a/b"),
        ("Total", "/c%"),
        ("Unused", "/z"),
    ]
    files = [
        tables.stored_file(
            f"{rng.choice(folders)}/f{file_index}",
            rng.choice([*SIZES, 1_048_575, 1_048_576]),
            datetime(2016, 12, 20)
            + timedelta(days=rng.randrange(30), microseconds=rng.choice([0, -1])),
        )
        for file_index in range(80)
    ]
    return [
        *files,
        tables.stored_file("/a/folder/"),
        *(tables.storage_stream(*stream) for stream in streams),
    ]


def _generate_dump_rows(rng):
    files = [
        (name, day) for name in ("part-10", "part-9", "Part-é", "") for day in DAYS[:2]
    ]
    rows = [
        tables.dump_line(line_no, line, name, day)
        for name, day in files
        for line_no, line in enumerate(rng.sample(LINES, 20), start=1)
    ]
    return [*rows, tables.dump_line(1, HEADER, day=DAYS[2])]


def generate_edge_case_rows(seed=1):
    """Generate edge-case rows for all tables, in random order."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    rows = [
        *_generate_replica_rows(rng, maybe_null),
        *_catalog(rng, maybe_null),
        *_generate_storage_rows(rng),
        *_generate_dump_rows(rng),
    ]
    rng.shuffle(rows)
    return rows + [
        tables.disk_pool(
            n, maybe_null(rng.choice(SITES)), maybe_null(rng.choice(SIZES))
        )
        for n in range(40)
    ]


def write_edge_case_tables(root, seed=1):
    """Write each table as two files."""
    rows = generate_edge_case_rows(seed)
    tables.write_tables(root, *rows[::2])
    return tables.write_tables(root, *rows[1::2])
