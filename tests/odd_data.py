"""Generate small raw tables containing nulls, ties, duplicates and extreme values.

All rows are synthetic test data, and the malformed text is intentional.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType

from fxtally.schemas import BIGINT, INPUT_TABLES, INT, TEXT, TIMESTAMP, build_schema
from tests.support import create_arrow_table

ORDER_LINES_SCHEMA = build_schema(
    **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], BIGINT),
    l_linenumber=INT,
    **dict.fromkeys(
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], DoubleType()
    ),
    **dict.fromkeys(["l_returnflag", "l_linestatus"], TEXT),
    l_shipdate=TIMESTAMP,
)

START_DATE = dt.date(2022, 11, 20)
NUM_DAYS = 80
HOME_CURRENCIES = {
    "Alba": "GBP",
    "ALBA": "USD",
    "São Verro": "EUR",
    "Upper, Vale": "USD",
    "Nord": "EUR",
    " ": "JPY",
}
COUNTRIES = [
    *HOME_CURRENCIES,
    None,
    "",
    "alba",
    " SÃO  VERRO ",
    'say "x"|y',
    "two\r\nlines\n",
    "back\\",
    "🙂",
    "￮",
]
BASE_EXCHANGE_RATES = {"GBP": 1, "EUR": 1.2, "USD": 1.3, "JPY": 150, "WEAK": 30_000}
CURRENCIES = [*BASE_EXCHANGE_RATES, "EUR", "EUR", "eur", " USD", "", "XXX", None]
CUSTOMER_IDS = [*range(1, 25), -1, 0, -(2**63), 2**63 - 1, None]
TRANSACTION_IDS = [
    *range(150),
    *(n << 20 for n in range(-60, 60)),
    *(n << 56 for n in range(-128, 128, 2)),
]
INVALID_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-1-5",
    "0000-01-01",
    "2023-01-05x",
    "\t2023-01-05",
    "2023",
]
OUTLIER_DATES = ["1970-01-01", "1500-03-01", "2031-05-17", "2021-12-31", "2023-06-30"]
INVALID_NUMBERS = [
    None,
    "",
    "1e3",
    "NaN",
    ".5",
    "5.",
    "1,5",
    "1.1234567",
    "1234567890123",
    "٣",
    "5\n",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.00",
    "+7.5",
    " 7.50 ",
    "0.000001",
    "0.0005",
    "-2.5",
    "99999999.999999",
]


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    for name, schema in (INPUT_TABLES | {"lineitem": ORDER_LINES_SCHEMA}).items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _RowGenerator(seed)
    transactions = generator.with_copies(generator.transaction, 500)
    messages = [generator.message(offset) for offset in range(400)]
    return write_tables(
        output_dir,
        raw_customers=generator.with_copies(generator.customer, 35),
        raw_transactions=transactions,
        raw_exchange_rates=generator.quotes(),
        rate_corrections=generator.with_copies(generator.correction, 80),
        country_currencies=list(HOME_CURRENCIES.items()),
        customer_updates=[
            row
            for n in range(150)
            for row in [generator.update(n)] * generator.choice([1, 1, 2])
        ],
        ledger_entries=generator.ledger(transactions, messages),
        transaction_messages=messages,
        landing_lines=generator.landing_lines(),
        lineitem=generator.with_copies(generator.order_line, 200),
    )


class _RowGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.85):
        return default if self.random() < share else self.choice(alternatives)

    def with_copies(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def day(self, num_days: int = NUM_DAYS) -> dt.date:
        return START_DATE + dt.timedelta(self.randrange(num_days))

    def moment(self, num_days: int = NUM_DAYS) -> dt.datetime:
        time = self.choice(
            [dt.time.min, dt.time.min, dt.time(0, 0, 0, 1), dt.time(12), dt.time.max]
        )
        return dt.datetime.combine(self.day(num_days), time)

    def date_text(self, day: dt.date) -> str | None:
        return self.mostly(
            self.mostly(f"{day}", f" {day} ", f"{day}T9\n", f"{day} 10:00:00"),
            *INVALID_DATES,
        )

    def customer(self) -> tuple:
        country = self.mostly(self.choice(list(HOME_CURRENCIES)), *COUNTRIES, share=0.5)
        customer_id = self.choice(CUSTOMER_IDS)
        age = self.choice([None, -1, 30])
        return customer_id, country, age, self.choice([None, "", "other"])

    def payment(self, day: dt.date) -> tuple:
        return (
            self.mostly(self.choice(TRANSACTION_IDS), None, share=0.97),
            self.mostly(self.date_text(day), *OUTLIER_DATES, share=0.96),
            self.mostly(1, *CUSTOMER_IDS, share=0.35),
            self.mostly(self.choice(["in", "out"]), "OUT", "out ", "", None),
            self.mostly("EUR", *CURRENCIES, share=0.3),
            self.mostly(
                self.choice(["7.5", f"{self.uniform(0, 900):.2f}"]),
                *EDGE_CASE_NUMBERS,
                *INVALID_NUMBERS,
            ),
        )

    def transaction(self) -> tuple:
        load_date = self.choice(
            ["2022-12-31", "2023-01-01", "2023-05-31", "2023-05-31", "2023-06-01"]
        )
        return *self.payment(
            self.mostly(self.day(), START_DATE, share=0.7)
        ), dt.date.fromisoformat(load_date)

    def quote(
        self, day: dt.date, source_currency: str | None, target_currency: str | None
    ) -> tuple:
        rate = BASE_EXCHANGE_RATES.get(target_currency, 3) * self.mostly(
            self.uniform(0.95, 1.05), 1, 1.2, 10, 0.1
        )
        rate_id = self.mostly(self.randrange(3000), None, share=0.99)
        return (
            rate_id,
            source_currency,
            target_currency,
            self.date_text(day),
            self.mostly(f"{rate:.6f}", *EDGE_CASE_NUMBERS, None),
        )

    def quotes(self) -> list[tuple]:
        rows = []
        for day in (
            START_DATE + dt.timedelta(n) for n in range(NUM_DAYS) if n % 13 != 7
        ):
            rows += [
                self.quote(day, "GBP", target_currency)
                for target_currency in [*BASE_EXCHANGE_RATES, self.choice(CURRENCIES)]
            ]
            currency_codes = ["GBP", "EUR", "USD", "AAA", "AA", "BBB", "CCC", None]
            rows += [
                self.quote(
                    day, self.choice(currency_codes), self.choice(currency_codes)
                )
                for _ in range(8)
            ]
        return rows + self.sample(rows, 50)

    def correction(self) -> tuple:
        quote = self.quote(
            self.day(20), self.mostly("GBP", "gbp", None), self.choice(CURRENCIES)
        )
        return *quote, self.moment(2)

    def update(self, change_id: int) -> tuple:
        customer_id = self.mostly(1, *CUSTOMER_IDS[:-1], 99, share=0.35)
        operation = self.choice(["insert", "update", "update", "delete", "DELETE"])
        attributes = self.mostly(
            ("Alba", 30, None), self.customer()[1:], (None, None, None), share=0.4
        )
        return (
            change_id,
            customer_id,
            operation,
            self.moment(25),
            self.moment(),
            *attributes,
        )

    def message(self, offset: int) -> tuple:
        received_at = self.mostly(self.moment(15), dt.datetime(1970, 1, 1), share=0.99)
        values = self.payment(
            received_at.date() - dt.timedelta(self.choice([0, 0, 0, 1, 1, 2, 9, -1]))
        )
        fields = list(zip(INPUT_TABLES["raw_transactions"].names, values))
        body = dict(self.sample(fields, self.mostly(6, 5)))
        if self.random() < 0.2:
            field_name = self.choice([*body, "Amount", "fee"])
            body[field_name] = self.choice(
                [7, 7.0, "7", True, [7], {"transaction_id": 7}, 2**63, 'a":"b\\']
            )
        payload = json.dumps(body)
        invalid_payloads = [
            None,
            "",
            "{}",
            "7",
            f"[{payload}]",
            f"{payload} x",
            payload * 2,
            f"{payload}]",
            payload[: len(payload) // 2],
        ]
        return (
            offset,
            self.randrange(3),
            received_at,
            str(values[0]),
            self.mostly(payload, *invalid_payloads),
        )

    def ledger(self, transactions: list[tuple], messages: list[tuple]) -> list[tuple]:
        received_at_by_key = {
            key: received_at for _, _, received_at, key, _ in messages
        }
        day = dt.timedelta(days=1)
        microsecond = dt.timedelta(microseconds=1)
        time_offsets = [microsecond, day, -day, day + microsecond, -day - microsecond]
        entries = {}
        for transaction_id, _, customer_id, direction, currency, *_ in transactions[
            :300
        ]:
            key = (
                self.choice(TRANSACTION_IDS)
                if transaction_id is None
                else transaction_id
            )
            written_at = received_at_by_key.get(
                str(key), self.moment(200)
            ) + self.choice(time_offsets)
            amount = self.mostly(Decimal("7.50"), None, Decimal("9999999999999999.99"))
            transaction_date = self.mostly(START_DATE, None)
            entries[key] = (
                key,
                transaction_date,
                customer_id,
                direction,
                currency,
                amount,
                written_at,
            )
        return list(entries.values())

    def landing_lines(self) -> list[tuple]:
        record_types = {
            "customer": ("raw_customers", self.customer),
            "transaction": ("raw_transactions", lambda: self.payment(self.day())),
            "exchange_rate": (
                "raw_exchange_rates",
                lambda: self.quote(self.day(), "GBP", "EUR"),
            ),
        }
        rows = []
        for file_index in range(24):
            record_type, (table, row_factory) = list(record_types.items())[
                file_index % 3
            ]
            field_names = INPUT_TABLES[table].names
            columns = self.sample(
                [*field_names, field_names[1], "note"], len(field_names) + 1
            )
            header = self.mostly(self.csv_line(columns), f'"{",".join(columns)}', "")
            lines = [header]
            for _ in range(self.choice([0, 1, 3, 40])):
                line = self.csv_line(
                    [
                        dict(zip(field_names, row_factory())).get(name)
                        for name in columns
                    ]
                )
                lines.append(
                    self.mostly(
                        line, "", "  ", header, f"{line},", f'{line}"', f' "a",{line}'
                    )
                )
            rows += [
                (f"{record_type}/{file_index}.csv", 5 + 2 * line_index, line)
                for line_index, line in enumerate(lines)
            ]
        return self.sample(rows, len(rows))

    def csv_line(self, values: list) -> str:
        texts = [
            "" if value is None else " ".join(str(value).splitlines())
            for value in values
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            q if set(t) & set('",') else self.mostly(t, q)
            for t, q in zip(texts, quoted)
        )

    def order_line(self) -> tuple:
        keys = [self.choice([None, 1, 2]) for _ in range(4)]
        measures = [self.choice([None, 1.0, float("inf")]) for _ in range(4)]
        flags = [self.choice([None, "a", "B"]) for _ in range(2)]
        return *keys, *measures, *flags, self.mostly(self.moment(1), None)
