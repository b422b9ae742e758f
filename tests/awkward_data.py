"""Generate small datasets full of edge cases. All data, including the malformed records, is synthetic."""

import csv
import io
import json
import random
import unicodedata
from datetime import datetime, timedelta, timezone

from viatico.schemas import (
    AGING_SCHEMA,
    CATEGORIES,
    COST_COLLECTIONS,
    COST_COLUMNS,
    POPULATION_COSTS_SCHEMA,
    PRICE_COLUMN,
    AGEING_RATE_COLUMN,
    UPDATED_AT_COLUMN,
    TIERS,
)

COSTS_FIELD = "costos_diarios_estimados_en_dólares"
START_TIME = datetime(2026, 3, 6, 22, tzinfo=timezone.utc)

_HOT_COUNTRY = "Orvenia"
_CONTINENTS = [
    "Europa",
    "Europa",
    "África",
    "América",
    "Asia",
    "Asia",
    "asia",
    "",
    None,
]
_REGIONS = ["Norte", "Norte", "Norte", "Sur", "norte", "", None]
_PADDING = ["", "", "", " ", "\t", "\xa0", "\u3000", "\x85\x1f", " "]
_AMOUNTS = [
    0.0,
    -1.0,
    1.005,
    0.285,
    10.075,
    2.675,
    5.0,
    5.0,
    10.0,
    12.5,
    0.1,
    0.2,
    4000.0,
]
_NON_OBJECT_VALUES = [None, 7, "pendiente", '{"comida": {}}', [], [{}], True]
_EDGE_CASE_NUMBERS = [
    None,
    "12.5",
    "-3",
    "1e2",
    "4,5",
    " 7",
    "7\n",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "",
    True,
    [1],
    {"a": 1},
]
_UNKNOWN_FIELDS = [
    {"a.b": 1, "a": {"b": 2, "": {"c": {"d": {"e": [{"f": 1}]}}}}},
    {"o": {"_id": 1}},
]
_MALFORMED_JSON = [
    '{"país": "Cort',
    "",
    "null",
    "[]",
    '[{"país": "A"}]',
    '"texto"',
    '{"país": "A"} x',
    "{'pais': 'A'}",
]


def generate_edge_case_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate all ten datasets.

    Odd seeds yield no duplicate countries after the join, so loads succeed. Even seeds do, so loads are rejected.
    """
    generator = _DatasetGenerator(seed)
    names = generator.names
    duplicates = [_HOT_COUNTRY] * 30 + ([] if seed % 2 else names[:3] * 2)
    costs = [
        generator.cost_document(name)
        for name in [*names[:90], *duplicates, *generator.misspelt(25), "", " "]
    ]
    prices = [
        generator.price_document(name)
        for name in [
            *names[:80],
            *names[85:],
            _HOT_COUNTRY,
            _HOT_COUNTRY,
            *generator.misspelt(25),
            " ",
        ]
    ]
    ageing = [
        generator.ageing_row(name)
        for name in [*names[:75], *names[80:], *generator.misspelt(25), "", "", None]
    ]
    return {
        "cost_docs": [
            {
                "_id": f"c{index // 3}",
                "coleccion": COST_COLLECTIONS[index % 3],
                "pos": index // 6,
                "doc": doc,
            }
            for index, doc in enumerate(
                generator.shuffled([*map(generator.dump, costs), *_MALFORMED_JSON])
            )
        ],
        "price_docs": [
            {"_id": f"p{index}", "pos": index // 2, "doc": doc}
            for index, doc in enumerate(
                [*_MALFORMED_JSON, *map(generator.dump, prices)]
            )
        ],
        "envejecimiento": [
            {"id_pais": index - 5, **row} for index, row in enumerate(ageing)
        ],
        "poblacion_costos": [
            generator.population_row(name) for name in generator.skewed_names(300)
        ]
        * 2,
        "datos_integrados": [
            generator.warehouse_row(name)
            for name in [*names, _HOT_COUNTRY, "", " Relleno "]
        ],
        "source_changes": generator.changes(700),
        "csv_files": generator.csv_files(),
        "json_files": generator.json_files(),
        **generator.snapshots(),
    }


class _DatasetGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        syllables = ["ba", "lú", "ño", "re", "si", "tá", "mo"]
        random_names = {
            "".join(self.choices(syllables, k=4)).title() for _ in range(140)
        }
        edge_case_names = [
            "Z",
            "Ｚeta",
            "𝒵eta",
            'Isla "Sur", la',
            "Dos\nLíneas",
            "Barra\\n",
            "Cero\u200b",
            "Lar" + "go" * 150,
        ]
        self.names = self.shuffled([*sorted(random_names)[:100], *edge_case_names])
        self._typos = set(self.names)

    def shuffled(self, items: list) -> list:
        return self.sample(items, len(items))

    def sometimes(self, default, alternatives: list, probability: float = 0.05):
        return self.choice(alternatives) if self.random() < probability else default

    def padded(self, name: str | None) -> str | None:
        return name and self.choice(_PADDING) + name + self.choice(_PADDING)

    def amount(self) -> float | None:
        return self.sometimes(
            self.sometimes(round(self.uniform(1, 40), 3), _AMOUNTS, 0.3), [None]
        )

    def misspelt(self, count: int) -> list[str]:
        """Return misspelled country names that are unique across calls. Some contain multiple typos."""
        variants = []
        while len(variants) < count:
            name = self.choice([*self.names[75:95], *variants])
            pos = self.randrange(len(name))
            edits = [
                name[:pos] + "x" + name[pos:],
                name[:pos] + "y" + name[pos + 1 :],
                name[:pos] + name[pos + 1 :],
            ]
            variant = self.choice(
                [
                    *edits,
                    name + name[-1],
                    name.upper(),
                    unicodedata.normalize("NFD", name),
                ]
            ).strip()
            if variant and variant not in self._typos:
                self._typos.add(variant)
                variants.append(variant)
        return variants

    def skewed_names(self, count: int) -> list[str | None]:
        other_names = [*self.names[:45], *self.misspelt(5), "", " ", None]
        return [
            self.padded(
                _HOT_COUNTRY if self.random() < 1 / 3 else self.choice(other_names)
            )
            for _ in range(count)
        ]

    def dump(self, value) -> str:
        return json.dumps(
            value,
            ensure_ascii=self.random() < 0.3,
            indent=self.sometimes(None, [2], 0.2),
        )

    def country(self, name: str) -> dict:
        default = {self.choice(["país", "pais"]): self.padded(name)}
        edge_cases = [{}, {"país": None, "pais": name}, {"país": 5}]
        edge_cases += [{"pais": [name]}, {"pais": 5, "país": name}, {"PAÍS": name}]
        return self.sometimes(default, edge_cases, 0.1)

    def cost_document(self, name: str) -> dict:
        def make_tier_prices():
            tiers = {
                f"precio_{tier}_usd": self.sometimes(self.amount(), _EDGE_CASE_NUMBERS)
                for tier in TIERS
            }
            return self.sometimes(tiers, [{}, *_NON_OBJECT_VALUES], 0.02)

        costs = {
            category: make_tier_prices()
            for category in [*CATEGORIES, "compras"]
            if self.random() > 0.05
        }
        fields = {
            **self.country(name),
            "continente": self.sometimes(
                self.choice(_CONTINENTS),
                [3, 2.5, False, ["Asia", 1], {"z": 1, "a": None}],
            ),
            "región": self.choice(_REGIONS),
            "region": " Segunda ",
            "capital": self.sometimes('Puerto "Alto"', [None, "null", "NA"], 0.3),
            "población": self.sometimes(self.randrange(10**9), _EDGE_CASE_NUMBERS, 0.2),
            "poblacion": 1500.5,
            self.sometimes(
                COSTS_FIELD, [COSTS_FIELD.replace("ó", "o")]
            ): self.sometimes(costs, _NON_OBJECT_VALUES),
            **self.sometimes({}, _UNKNOWN_FIELDS, 0.2),
        }
        return {
            key: fields[key]
            for key in self.shuffled(list(fields))
            if "pa" in key or self.random() > 0.1
        }

    def price_document(self, name: str) -> dict:
        return {
            **self.country(name),
            **self.sometimes(
                {PRICE_COLUMN: self.sometimes(self.amount(), _EDGE_CASE_NUMBERS, 0.2)},
                [{}],
            ),
        }

    def ageing_row(self, name: str | None) -> dict:
        return {
            "nombre_pais": self.padded(name),
            "capital": self.choice([None, "", "Centro", "centro"]),
            "continente": self.choice(_CONTINENTS),
            "region": self.choice(_REGIONS),
            "poblacion": self.choice([None, 0.0, 2.5e6]),
            AGEING_RATE_COLUMN: self.amount(),
        }

    def population_row(self, name: str | None) -> dict:
        costs = {
            column: self.sometimes(self.randrange(-2, 30), [None, 2**40])
            for column in POPULATION_COSTS_SCHEMA.names[4:]
        }
        return {
            "_id": self.choice([None, "r1"]),
            "continente": "Asia",
            "pais": name,
            "poblacion": 7.0,
            **costs,
        }

    def warehouse_row(self, name: str) -> dict:
        return {
            "pais": name,
            "continente": self.choice(_CONTINENTS),
            "region": self.choice(_REGIONS),
            "capital": self.choice([None, "", "Centro", 'a"b\\c\r\n ']),
            "poblacion": self.choice([None, 0.0, -5.0, 2.5e6, 1.005e6, 125_000.0, 3e9]),
            **{
                column: self.amount()
                for column in [AGEING_RATE_COLUMN, *COST_COLUMNS, PRICE_COLUMN]
            },
            UPDATED_AT_COLUMN: "2026-02-01 08:30:07",
        }

    def changes(self, count: int) -> list[dict]:
        events = []
        for change_id, name in zip(
            self.shuffled(list(range(count))), self.skewed_names(count)
        ):
            changed_at = START_TIME + timedelta(
                minutes=30 * self.randrange(120),
                microseconds=self.choice([0, 0, -1, 1]),
            )
            costs = {
                category: {f"precio_{tier}_usd": self.amount() for tier in TIERS}
                for category in CATEGORIES
            }
            events.append(
                {
                    "change_id": change_id,
                    "pais": name,
                    "fuente": self.sometimes(
                        self.choice(["costos", "big_mac", "big_mac", "envejecimiento"]),
                        ["otra"],
                    ),
                    "is_delete": self.random() < 0.15,
                    "changed_at": changed_at,
                    "received_at": changed_at
                    + timedelta(minutes=self.choice([-5, 0, 0, 29, 30, 3000])),
                    "continente": self.choice(_CONTINENTS),
                    "region": self.choice(_REGIONS),
                    "poblacion": self.amount(),
                    "costos": self.sometimes(
                        {**costs, **self.sometimes({}, [{"comida": None}])}, [None]
                    ),
                    PRICE_COLUMN: self.choice([None, 2.5, 2.5, 2.5, 3.125]),
                    AGEING_RATE_COLUMN: self.amount(),
                }
            )
        return self.shuffled(events + self.sample(events, count // 10))

    def snapshots(self) -> dict[str, list[dict]]:
        def make_records(name: str) -> list[tuple[str, str]]:
            ageing = self.sometimes(
                self.ageing_row(name),
                [{"nombre_pais": name, AGEING_RATE_COLUMN: "9"}, {"nombre_pais": 4}],
                0.1,
            )
            documents = [self.cost_document(name), self.price_document(name), ageing]
            return list(
                zip(
                    [self.choice(COST_COLLECTIONS), "big_mac", "envejecimiento"],
                    map(self.dump, documents),
                )
            )

        step_by_snapshot = {7: 0, 3: 1, 4: 1, 9: 2, 1: 3, 5: 4, 2: 5, 6: 6, 8: 7}
        no_prices_id = 9
        no_records_id = 2
        duplicates_id = 6
        no_notice_id = 8
        state = {name: make_records(name) for name in self.names[:25]}
        rows = []
        for snapshot_id in step_by_snapshot:
            state.update(
                {name: make_records(name) for name in self.sample(sorted(state), 4)}
            )
            records = [
                record
                for name in state
                if self.random() > 0.15
                for record in state[name]
            ]
            records += [
                ("asia", _MALFORMED_JSON[0]),
                ("envejecimiento", "[]"),
                ("oceania", records[0][1]),
            ]
            records += self.sample(records, 12) if snapshot_id == duplicates_id else []
            rows += [
                {"snapshot_id": snapshot_id, "fuente": source, "doc": doc}
                for source, doc in records
                if snapshot_id != no_records_id
                and (snapshot_id, source) != (no_prices_id, "big_mac")
            ]
        notices = [
            {
                "snapshot_id": snapshot_id,
                "taken_at": START_TIME + timedelta(minutes=30 * step),
                "announced_at": START_TIME,
            }
            for snapshot_id, step in step_by_snapshot.items()
            if snapshot_id != no_notice_id
        ]
        return {
            "snapshot_notices": self.shuffled(notices + notices[:2]),
            "snapshot_records": rows,
        }

    def csv_text(self, header: list[str], records: list[dict]) -> str:
        buffer = io.StringIO()
        quoting = self.sometimes(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3)
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            self.choice([name, name.upper(), f" {name.replace('_', ' ')}\t"])
            for name in header
        )
        edge_case_cells = [
            "NA",
            "#N/A N/A",
            " NA",
            "",
            " ",
            "12.0",
            "12.5",
            "12,5",
            " 7 ",
            "2.900e+01",
            "s/d",
            "1e19",
            "inf",
        ]
        for record in records:
            cells = [
                self.sometimes(record.get(name), edge_case_cells) for name in header
            ]
            writer.writerows(
                [
                    self.sometimes(cells, [cells[:2], cells[:1]]),
                    *self.sometimes([], [[[]]]),
                ]
            )
        body = self.choice(["", "\ufeff", "\n"]) + buffer.getvalue()
        return self.sometimes(body, [body.rstrip("\r\n")], 0.4)

    def csv_files(self) -> list[dict]:
        files = []
        for batch_index in range(20):
            names = self.names[5 * batch_index : 5 * batch_index + 5]
            keys = [
                self.sometimes(self.choice([f"{key}", f"{key}.0", ""]), ["-4"])
                for key in range(9 * batch_index, 999)
            ]
            header = self.sometimes(
                self.shuffled([*AGING_SCHEMA.names, "notas"]),
                [AGING_SCHEMA.names[:-1]],
                0.1,
            )
            ageing = [
                {"id_pais": key, **self.ageing_row(name)}
                for key, name in zip(keys, names)
            ]
            files.append(("envejecimiento", self.csv_text(header, ageing)))
            header = self.sample([*POPULATION_COSTS_SCHEMA.names, "población"], 7)
            population = [
                {**self.population_row(name), "_id": key}
                for key, name in zip(keys, names)
            ]
            files.append(("poblacion_costos", self.csv_text(header, population)))
        malformed = ["", "\n\r\n", "\ufeff", "pais\n", 'pais\n""']
        malformed += [
            "pais,PAIS\na,b",
            "pais\na,b",
            'pais\n"a',
            'pais\n"a"b',
            'pais,x\na"b,"c"",\n"d"\ne"',
        ]
        files += [
            (table, text)
            for text in malformed
            for table in ("envejecimiento", "poblacion_costos")
        ]
        files += [files[0], files[1], ("otra", "a\n1")]
        return [
            {
                "file_id": 3 * index - 9,
                "tabla": table,
                "file_name": f"{index}.csv",
                "file_text": text,
            }
            for index, (table, text) in enumerate(files)
        ]

    def json_files(self) -> list[dict]:
        files = []
        for file_index in range(40):
            collection = (
                "big_mac"
                if file_index % 2
                else self.choice(["europa", "africa", "america"])
            )
            make_document = (
                self.price_document if file_index % 2 else self.cost_document
            )
            documents = []
            for name in self.names[5 * (file_index // 2) :][:5]:
                doc_id = self.sometimes(
                    f"id {name}",
                    [None, 1, "1", 1.5, "null", "", True, {"$oid": "a"}, [1, 2]],
                    0.3,
                )
                document = make_document(name)
                documents.append(
                    self.choice(
                        [
                            document,
                            {"_id": doc_id, **document},
                            {**document, "_id": doc_id},
                        ]
                    )
                )
            wrapper = {
                "nota": "[no]",
                "meta": {"lista": [1]},
                "z": documents,
                "a": [{"país": "Anulado"}],
            }
            files.append(
                (collection, self.dump(self.choice([documents, documents, wrapper])))
            )
        malformed = [None, "[]", "42", "null", '{"e": [], "z": [{}]}']
        malformed += ["[{}, 1]", "[{}, null]", '["{}"]', "[{}]]", "{}{}", ""]
        files += [
            ("asia", text)
            for text in [*malformed, '{"país": "A", "tags": ["x"]}', files[0][1][:-9]]
        ]
        files += [
            files[2],
            ("otra/rara", '{"_id": 5}'),
            ("otra/rara", " {} \n"),
            ("", '[{"\\u005fid": 5, "b": null}]'),
        ]
        return [
            {
                "file_id": 2 * index - 4,
                "coleccion": collection,
                "file_name": f"{index}.json",
                "file_text": text,
            }
            for index, (collection, text) in enumerate(files)
        ]
