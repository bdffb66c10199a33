"""Generate a small synthetic metastore with name collisions, ties, duplicates, cycles and special characters."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_metastore

CATALOGS = ["depot", "depot_new", "old_depot", "unlisted"]
SCHEMAS = ["a", "a_1", "A", "default", "x y", "007"]
TABLES = ["t", "t_1", "t2", "u", "v", "w", "T", "größe", "it`s", "a-b", "None", "p/q=r"]
PRINCIPALS = ["ann", "Ann", "b`b", "all staff", "Ünal", "None"]
TEXTS = [None, "", "None", "it's", "back\\slash", "two\nlines", " padded ", "集計😀"]
LOCATIONS = [
    f"s3://{path}"
    for path in ("", "b", "b/", "b/x", "b/x//", "b/x/y", "b/x//y", "b/x_2", "B/x")
] + ["/x", ""]
PROPERTIES = [
    "[]",
    "[a=1,b=2]",
    "[a=1,a=2]",
    "a=,b",
    "[[a=1=2, b=2]]",
    "[=x,A=1]",
    "",
    "[b=2,a=1]\n",
]
DDL_PIECES = [
    "depot.a.t",
    "`depot`.a.t",
    "DEPOT.a",
    "old_depot.a",
    "/depot.x",
    "x.depot.y",
    "'depot.a'",
    "'it\\'s depot.'",
    "'\\\\'",
    "'",
    "TBLPROPERTIES ('k' = 'v')",
    "LOCATION 's3://depot.x/y'",
    "CREATE TABLE",
    "IF NOT EXISTS",
    "édepot.a",
    "😀",
]
SEPARATORS = [" ", " ", "\n", "\n", "\r\n", "\r", "\t", "\u2028", "\x1c", "\x85"]
ERRORS = [
    *[None] * 3,
    "",
    "PERMISSION_DENIED: `a`.`t` 12",
    "permission denied 'x1' 7 it's",
    "line 3\nPERMISSION_DENIED",
    "`a'b`c' ٣",
]


class _Builder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.objects = list(itertools.product(CATALOGS, SCHEMAS, TABLES))
        self.built_in = [
            (catalog, "information_schema", name)
            for catalog in CATALOGS[:2]
            for name in ("t", "u")
        ]

    def some(self, items, fraction: float) -> list:
        return [item for item in items if self.random.random() < fraction]

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.some(rows, 0.2)
        self.random.shuffle(rows)
        return rows

    def usually(self, common, *rare):
        return common if self.random.random() < 0.8 else self.pick(rare)

    def audit(self) -> tuple:
        year = self.pick([2022, 2023, 2024])
        last_altered = {
            2022: None,
            2023: datetime(2025, 6, 20),
            2024: datetime(2025, 11, 3, 1, 30),
        }[year]
        return datetime(year, 1, 1), self.pick(PRINCIPALS), last_altered, None

    def owner(self):
        return self.pick([None, *PRINCIPALS[:3]])

    def ddl(self):
        prefix = self.pick(
            [
                "CREATE TABLE ",
                "CREATE TABLE ",
                "CREATE VIEW ",
                "CREATE VIEW IF NOT EXISTS ",
                "",
            ]
        )
        body = "".join(
            self.pick(DDL_PIECES) + self.pick(SEPARATORS)
            for _ in range(self.random.randrange(7))
        )
        return self.usually(prefix + body, None, prefix + body.rstrip())

    def query(self, levels: int):
        def make_table_reference() -> str:
            parts = [
                self.usually("depot", *CATALOGS),
                self.pick(SCHEMAS[:4]),
                self.pick(TABLES[:7]),
            ][-levels:]
            identifier = ".".join(
                self.usually(part, f"`{part}`", part.upper()) for part in parts
            )
            return (
                self.pick(["FROM ", "join\t", "From\r\n", "valid_from ", "VIEW "])
                + identifier
            )

        return self.usually(
            "SELECT 1 "
            + " ".join(make_table_reference() for _ in range(self.random.randrange(4))),
            None,
            "",
        )

    def tables(self) -> list:
        return [
            (
                *name,
                self.pick(
                    [
                        "EXTERNAL",
                        "EXTERNAL",
                        "EXTERNAL",
                        "MANAGED",
                        "VIEW",
                        "STREAMING_TABLE",
                    ]
                ),
                self.usually("DELTA", None, "UNITY_CATALOG", "CSV", "None"),
                self.pick([None, "dir", "d`ir", "ERROR"]),
                self.owner(),
                "YES",
                self.pick(TEXTS),
                *self.audit(),
            )
            for name in [
                *self.some(self.objects, 0.8),
                *self.built_in,
                ("old_depot", "information_schema", "T"),
            ]
        ]

    def views(self) -> list:
        queries = {name[1:]: self.query(3) for name in self.objects + self.built_in}

        def make_variant(query):
            if not query:
                return query
            return self.pick(
                [
                    query,
                    query,
                    query.upper() + "\n",
                    query.replace("depot.", "depot_new."),
                    self.query(3),
                ]
            )

        names = self.some(self.objects + self.built_in, 0.5)
        return [(*name, make_variant(queries[name[1:]]), "NO", None) for name in names]

    def columns(self) -> list:
        return [
            (
                *name,
                column,
                self.usually(position, 0, 2, -1, 100_000),
                self.usually(None, "None", "1"),
                self.usually("YES", "NO"),
                self.usually("int", "decimal(9,2)"),
                self.usually("INT", "INT", "DECIMAL"),
                self.usually(None, 0, 1),
                self.pick(TEXTS),
            )
            for name in self.some(self.objects + self.built_in, 0.85)
            for position, column in enumerate(
                self.some(["id", "Id", "a b", "c`d", "é", "z"], 0.85)
            )
        ]

    def privileges(self) -> list:
        def make_grant(level: str) -> tuple:
            return (
                self.usually(self.pick(CATALOGS[:2]), *CATALOGS),
                (
                    self.usually(None, "a")
                    if level == "CATALOG"
                    else self.pick([*SCHEMAS, None, "information_schema"])
                ),
                (
                    self.pick([*TABLES, None])
                    if level == "TABLE"
                    else self.usually(None, "t")
                ),
                level,
                self.pick(PRINCIPALS),
                self.pick(
                    [
                        "SELECT",
                        "SELECT",
                        "USE_SCHEMA",
                        "USE_SCHEMA",
                        "ALL_PRIVILEGES",
                        "CREATE_VIEW",
                        "MODIFY",
                    ]
                ),
                self.usually("ann", None, "System user"),
                self.usually("NONE", "CATALOG", "SCHEMA"),
            )

        grant_counts = {"CATALOG": 22, "SCHEMA": 120, "TABLE": 500, "VOLUME": 10}
        return self.with_repeats(
            [
                make_grant(level)
                for level, count in grant_counts.items()
                for _ in range(count)
            ]
        )

    def constraints(self) -> list:
        def pick_referenced_key(catalog: str, schema: str) -> tuple:
            namespace = self.usually(catalog, *CATALOGS[:3], None), self.usually(
                schema, *SCHEMAS
            )
            return *namespace, f"pk_{self.pick(TABLES)}"

        primary_keys = [
            (c, s, f"pk_{t}", t, "PRIMARY KEY", None, None, None)
            for c, s, t in self.some(self.objects, 0.9)
        ]
        foreign_keys = [
            (c, s, f"fk_{t}_{n}", t, "FOREIGN KEY", *pick_referenced_key(c, s))
            for n, fraction in enumerate((0.7, 0.2))
            for c, s, t in self.some(self.objects, fraction)
        ]
        return primary_keys + foreign_keys

    def descriptions(self) -> list:
        rows = []
        for name in self.some(self.objects + self.built_in, 0.9):
            ambiguous_columns = [
                ("id", "int"),
                ("Location", "string"),
                ("Owner", "string"),
                ("Table Properties", "c=1"),
            ]
            columns = self.some(ambiguous_columns, 0.3)
            columns += [(f"c{n}", "int") for n in range(self.usually(0, 0, 62, 130))]
            details = [
                ("# Partition Information", ""),
                ("", ""),
                ("# Detailed Table Information", ""),
                ("Type", "EXTERNAL"),
                ("Location", self.pick(LOCATIONS)),
                ("Provider", "delta"),
                ("Owner", self.pick(PRINCIPALS)),
                ("Owner", "second"),
                ("Table Properties", self.pick(PROPERTIES)),
            ]
            row_numbers = itertools.count(
                self.usually(1, -70, 60), self.usually(1, 3, 50)
            )
            rows += [
                (*name, next(row_numbers), *line, None)
                for line in columns + self.some(details, 0.85)
            ]
        return self.with_repeats(rows)

    def captures(self) -> list:
        names = [
            name
            for name in self.objects + self.built_in
            for _ in range(self.pick([0, 1, 1, 2, 3, 8]))
        ]
        self.random.shuffle(names)
        ddl_variants = {name: [self.ddl(), self.ddl()] for name in names}
        timestamps = [
            datetime(2025, 6, day) + timedelta(microseconds=offset)
            for day in (16, 20)
            for offset in (-1, 0, 1)
        ]
        rows = [
            (
                capture_id,
                *name,
                self.pick(timestamps),
                self.pick(ddl_variants[name]),
                self.pick(ERRORS),
            )
            for capture_id, name in enumerate(names, start=-50)
        ]
        return self.with_repeats(rows)

    def log(self) -> list:
        # Span the hour skipped by the North American daylight saving time transition.
        timestamps = [
            datetime(2025, 3, 9, 1) + timedelta(minutes=20 * n) for n in range(9)
        ]
        return self.with_repeats(
            [
                (
                    n,
                    self.pick([1, 2]),
                    self.pick(timestamps),
                    self.pick(["CREATE_TABLE", "CREATE_TABLE", "DROP_TABLE", "GRANT"]),
                    self.usually("depot_new", "depot"),
                    self.pick(SCHEMAS[:5]),
                    self.pick(TABLES),
                    self.pick([0, 0, 0, 1, 2, 4, 5]),
                    self.usually(self.random.randrange(50), None, 0, -3, 10**6, 10**12),
                    self.pick(ERRORS),
                )
                for n in range(500)
            ]
        )

    def table_rows(self) -> list:
        column_options = [
            [None, *range(25)],
            TEXTS,
            [None, 0, -1, 40],
            [None, 2023, 2024],
            [None, 13],
            [
                None,
                0.0,
                -0.0,
                float("nan"),
                float("inf"),
                -float("inf"),
                1.0,
                1.0 + 1e-12,
                1.1,
            ],
            [
                None,
                [],
                [None],
                ["a", None],
                [None, "a"],
                ["a", "b"],
                ["b", "a"],
                ["ab"],
            ],
            [
                None,
                [],
                [("k", None)],
                [(None, "k")],
                [("k", "1"), ("j", None)],
                [("j", None), ("k", "1")],
            ],
            [None, datetime(2025, 1, 1), datetime(2025, 1, 1, microsecond=1)],
        ]
        rows = []
        for table in [
            ("a", "t"),
            ("A", "t"),
            ("007", "größe"),
            ("x y", "p/q=r"),
            ("a", ""),
            ("a_1", "u"),
        ]:
            for _ in range(30):
                values = [self.pick(options) for options in column_options]
                mutated_values = [
                    value if self.random.random() < 0.9 else self.pick(options)
                    for value, options in zip(values, column_options, strict=True)
                ]
                copies = [
                    ("depot", *table, *values),
                    ("depot_new", *table, *mutated_values),
                    ("old_depot", *table, *values),
                ]
                rows += self.some(copies, 0.9)
        matching_rows = [
            (catalog, "a", "u", *row[3:])
            for row in rows[:20]
            for catalog in CATALOGS[:2]
        ]
        unmatched_rows = [
            (*name, *row[3:])
            for row in rows[:5]
            for name in [("depot", "a", "v"), ("depot_new", "a", "w")]
        ]
        return self.with_repeats(rows) + matching_rows + unmatched_rows


def generate_edge_case_relations(seed: int) -> dict[str, list]:
    builder = _Builder(seed)
    schemas = builder.some(
        itertools.product(CATALOGS, [*SCHEMAS, "information_schema"]), 0.8
    )
    catalog_names = [*CATALOGS[:3], "", "1"]
    legacy_names = builder.some(itertools.product(SCHEMAS, TABLES, (True, False)), 0.5)
    return {
        "meta_catalogs": [
            (name, builder.owner(), builder.pick(TEXTS), *builder.audit())
            for name in catalog_names
        ],
        "meta_schemata": [
            (*name, builder.owner(), builder.pick(TEXTS), *builder.audit())
            for name in schemas
        ],
        "meta_tables": builder.tables(),
        "meta_views": builder.views(),
        "meta_columns": builder.columns(),
        "meta_privileges": builder.privileges(),
        "meta_constraints": builder.constraints(),
        "describe_rows": builder.descriptions(),
        "ddl_captures": builder.captures(),
        "legacy_views": [
            (*name, builder.query(builder.usually(2, 1, 3))) for name in legacy_names
        ],
        "statement_log": builder.log(),
        "table_rows": builder.table_rows(),
    }


def write_edge_case_metastore(output_dir: Path, seed: int) -> str:
    return write_metastore(output_dir, **generate_edge_case_relations(seed))
