"""Small random tables with many ties, nulls, duplicates and overlaps, and one hot product key.

All data is synthetic, including the malformed response bodies.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta

from tests.support import Tables, timestamp_at, day

HOT = "HOT"
NAN = float("nan")
# IDs that differ only in case, padding or Unicode normalization, or sort differently in UTF-16.
_IDS = ["A", "a", "A ", "B", "\u00c9", "E\u0301", "\U0001f331", "\uffff", "N/A", ""]
_IDS += ["CURR_X", "CURR_Y", "C", "D"]
_CURRENCIES = ["ARS", "QA", "QB", "QC", "QD", "PEG", "ars"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, *edge_cases, share: float = 0.2):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def product(self, *edge_cases) -> str | None:
        product_id = self.mostly(self.random.choice(_IDS), HOT, share=0.35)
        return (
            self.mostly(product_id, *edge_cases, share=0.06)
            if edge_cases
            else product_id
        )

    def description(self, *edge_cases) -> dict:
        return {
            "name": self.mostly(
                "n", "N", "n ", None, "", "N/A", "🌱" * 200, *edge_cases, share=0.1
            ),
            "category": self.mostly(
                "c", "d", "ALL", None, "N/A", *edge_cases, share=0.1
            ),
        }

    def stored_price(self):
        near_one = self.random.choice(
            ["1", "1.005", "1.01", "1.0101", "0.99", "0.9899", "2"]
        )
        return self.mostly(near_one, None, "0", "-1", "99999999999.9999", share=0.1)

    def arrival(self, day_offset: int):
        return timestamp_at(
            day_offset,
            self.mostly(self.random.choice([6, 6, 12, 18]), 30, 30.001, 54, 150, -20),
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = self.random.sample(rows, len(rows) // 8)
        redelivered = [
            {**row, "loaded_at": row["loaded_at"] + timedelta(1)}
            for row in duplicates[::2]
        ]
        null_row = {**dict.fromkeys(rows[0]), "loaded_at": timestamp_at(40)}
        rows = rows + duplicates + redelivered + [null_row, null_row]
        self.random.shuffle(rows)
        return rows

    def products(self) -> list[dict]:
        rows = []
        for _ in range(2200):
            day_offset = self.mostly(self.random.randint(75, 121), *range(-15, 40))
            price = round(1 + self.random.randint(-6, 6) * 0.003, 4)
            edge_cases = (
                None,
                NAN,
                0.0,
                -0.0,
                -1.0,
                1.00005,
                0.00004,
                10.5,
                1e14,
                99999999999999.98,
            )
            rows.append(
                {
                    "product_id": self.product(None, "x" * 51, "UNKNOWN"),
                    **self.description("x" * 201),
                    "price_usd": self.mostly(price, *edge_cases, share=0.1),
                    "price_date": self.mostly(day(day_offset), None, share=0.02),
                    "loaded_at": self.arrival(day_offset),
                }
            )
        flat_price_row = {
            **rows[0],
            "product_id": "FLAT",
            "name": "n",
            "category": "c",
            "price_usd": 3.3,
        }
        rows += [
            {**flat_price_row, "price_date": day(n), "loaded_at": timestamp_at(n)}
            for n in range(80, 120)
        ]
        return self.with_repeats(rows)

    def fx_rates(self) -> list[dict]:
        rows = []
        cross_pairs = [
            ("QA", "QB"),
            ("QB", "X1"),
            ("X2", "X1"),
            ("X2", "X3"),
            ("QC", "X1"),
            ("I", "J"),
        ]
        cross_pairs += [
            ("QB", "QA"),
            ("QD", "USD"),
            ("QA", "QA"),
            ("QA", "ARS"),
            ("USD", "USD"),
        ]
        for day_offset in [*range(-5, 32), *range(70, 122)]:
            trend = math.exp(self.random.gauss(0, 0.05))
            for base, quote in [*(("USD", code) for code in _CURRENCIES), *cross_pairs]:
                noise = self.random.gauss(
                    1, 0.005 if quote in ("QA", "QB", "QC") else 0.05
                )
                rate = 7.0 if quote == "PEG" else round(trend * noise, 7)
                for _ in range(self.mostly(1, 0, 2, share=0.08)):
                    edge_cases = (None, NAN, 0.0, -1.0, 1e12, 1.0000005)
                    rows.append(
                        {
                            "price_date": self.mostly(
                                day(day_offset), None, share=0.01
                            ),
                            "base_currency": self.mostly(
                                base, None, "x" * 11, share=0.01
                            ),
                            "quote_currency": self.mostly(
                                quote, None, "ARS ", share=0.01
                            ),
                            "fx_rate": self.mostly(
                                rate, *edge_cases, share=0.1 * (quote == "ARS")
                            ),
                            "loaded_at": self.arrival(day_offset),
                        }
                    )
        return self.with_repeats(rows)

    def extras(self) -> list[dict]:
        rows = []
        for _ in range(500):
            day_offset = self.random.randint(75, 121)
            rating = self.random.choice(["A+", "A", "A-", "B+"])
            edge_cases = (None, NAN, 0.0, -3.0, 1.005, 1e16, 9999999999999998.0)
            rows.append(
                {
                    "product_id": self.product(None, "UNQUOTED"),
                    "rating": self.mostly(rating, None, "a", "A ", "under review"),
                    "volume": self.mostly(
                        float(self.random.randint(1, 9)), *edge_cases
                    ),
                    "price_date": self.mostly(day(day_offset), None, share=0.02),
                    "loaded_at": self.arrival(day_offset),
                }
            )
        return self.with_repeats(rows)

    def ratings(self) -> list[dict]:
        product_ids = [
            prefix + code
            for prefix in ("CURR_", "CRYPTO_")
            for code in ("X", "x", "Y", "K", "L")
        ]
        rows = []
        for _ in range(120):
            day_offset = self.random.randint(28, 46)
            rows.append(
                {
                    "product_id": self.mostly(
                        self.random.choice(product_ids), None, share=0.05
                    ),
                    "rating": self.mostly(
                        self.random.choice("AB"), None, "", "under review"
                    ),
                    "rated_on": self.mostly(day(day_offset), None, share=0.05),
                    "loaded_at": self.arrival(day_offset),
                }
            )
        return self.with_repeats(rows)

    def measures(self) -> dict:
        return {
            "price_usd": self.stored_price(),
            "fx_rate": self.mostly("1000", None, "0", "1", "1000.005"),
            "price_local": self.mostly("1000", None, "1000.01", "1000.02"),
            "volume": self.mostly(None, "0", "-1", "2.5", "7", share=0.4),
            "local_currency": self.mostly("ARS", None, "N/A", "QA", share=0.1),
            "rating": self.mostly(None, "A", share=0.05),
            "job_version": self.mostly("1.0", None, share=0.05),
        }

    def staging(self) -> list[dict]:
        rows = []
        for _ in range(150):
            product_id = f"S{self.random.randrange(70)}"
            row = {
                "product_id": self.mostly(product_id, HOT, HOT, HOT, None, share=0.4),
                **self.description(),
                **self.measures(),
                "price_date": self.mostly(day(31), day(20), None),
                "processed_at": timestamp_at(31),
                "loaded_at": timestamp_at(31) + timedelta(microseconds=123456),
            }
            rows += [row] * self.mostly(1, 2)
        return rows

    def dim_product(self) -> list[dict]:
        product_ids = [self.product() for _ in range(120)] + [
            f"S{n % 60}" for n in range(80)
        ]
        rows = []
        for key, product_id in zip(
            self.random.sample(range(1, 260), len(product_ids)), product_ids
        ):
            start_day = self.random.randint(-45, 30)
            duration_days = self.random.choice([-1, 0, 1, 3, 9, 40])
            valid_to = self.mostly(day(start_day + duration_days), None, share=0.3)
            is_current = self.mostly(
                int(valid_to is None or product_id.startswith("S")), 0, 1, None, 2
            )
            rows.append(
                {
                    "product_key": key,
                    "product_id": product_id,
                    **self.description("Moneda X", "Forex"),
                    "base_price": self.stored_price(),
                    "valid_from": day(start_day),
                    "valid_to": valid_to,
                    "is_current": is_current,
                    "created_at": self.mostly(
                        timestamp_at(start_day), None, timestamp_at(24)
                    ),
                    "updated_at": self.mostly(
                        timestamp_at(start_day + 9),
                        None,
                        timestamp_at(24),
                        timestamp_at(29),
                        share=0.5,
                    ),
                }
            )
        for n in range(12):
            validity = {
                "valid_from": day(n - 30),
                "valid_to": day(n - 30) if n < 11 else None,
            }
            attributes = {
                "product_id": "OLD",
                "name": "nm"[n // 4 % 2],
                "is_current": int(n == 11),
            }
            rows.append({"product_key": 300 + n, **attributes, **validity})
        return rows

    def fact_sales(self) -> list[dict]:
        rows = []
        for _ in range(500):
            day_offset = self.random.choice([*range(-40, 10), *range(12, 31)])
            row = {
                "product_key": self.mostly(
                    self.random.randrange(1, 260), 7, share=0.35
                ),
                "date_key": int(f"{day(day_offset):%Y%m%d}"),
                **self.measures(),
            }
            for delay in self.mostly([0], [0, 0], [0, 1], [2, 2, 5, 5]):
                rows.append({**row, "loaded_at": timestamp_at(day_offset + delay)})
        return rows

    def body(self, feed: str) -> str | None:
        codes = [
            "ARS",
            "X",
            "Y",
            "x",
            "X ",
            "QA",
            "QB",
            "é\n",
            "Z" * 46,
            "K",
            "L",
            "M",
            "N",
        ]
        rates = {}
        for code in self.random.sample(codes, self.random.randint(0, len(codes))):
            rate = round(self.random.gauss(1, 0.01), 5)
            edge_cases = (
                None,
                "n/a",
                "",
                0,
                -2,
                str(rate),
                "1e-3",
                5e-5,
                1.5e-4,
                1e-15,
                3e4,
                True,
                [1],
            )
            rates[code] = self.mostly(rate, *edge_cases, "NaN", "Infinity", {"a": 1})
        is_nested = self.mostly(feed == "extras", True, False, share=0.1)
        payload = (
            {"data": {"rates": rates}} if is_nested else {"base": "EUR", "rates": rates}
        )
        text = json.dumps(payload, indent=self.mostly(None, 2))
        malformed = (
            text[:-1],
            text + "}",
            text + text,
            text.replace('"', "'"),
            "<html>",
            "",
            None,
        )
        wrong_schema = (
            "{}",
            "[]",
            "[1, {}]",
            "7",
            "null",
            '{"rates": null}',
            '{"Rates": {"X": 1}}',
        )
        return self.mostly(
            text,
            *malformed,
            *wrong_schema,
            '{"rates": [1], "data": {"rates": {"X": 2}}}',
        )

    def rate_payloads(self) -> list[dict]:
        rows = []
        for _ in range(130):
            feed = self.random.choice(["products", "products", "fx_rates", "extras"])
            day_offset = self.mostly(self.random.randint(32, 45), 32)
            rows.append(
                {
                    "feed": feed,
                    "price_date": self.mostly(day(day_offset), None),
                    "fetched_at": self.arrival(day_offset),
                    "http_status": self.mostly(
                        200, 299, 300, 199, 503, None, share=0.1
                    ),
                    "body": self.body(feed),
                }
            )
        return rows


def write_edge_case_tables(tables: Tables, seed: int) -> str:
    """Write all edge-case tables to a data directory and return its path."""
    generator = _EdgeCaseGenerator(seed)
    for name in ("products", "fx_rates", "extras", "staging"):
        rows = getattr(generator, name)()
        tables.add(name, *rows[::2]).add(name, *rows[1::2])
    for name in ("dim_product", "fact_sales", "rate_payloads", "ratings"):
        tables.add(name, *getattr(generator, name)())
    return tables.add("paired_payloads", *generator.rate_payloads()).path
