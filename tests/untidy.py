"""Generate a small random dataset in which every known data quality issue occurs frequently.

All data is synthetic, including the deliberately corrupted payloads and hex strings.
Accounts, blocks and amounts have low cardinality, so ties, duplicates and edge cases are common.
"""

import itertools
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally import abi
from chaintally.abi import ArgumentType
from chaintally.functions.amounts import MAX_AMOUNT
from chaintally.plans.defaults import NEW_TOKEN, START_BLOCK, STORED_TOKEN
from chaintally.sources import schemas
from tests.support import address, event_row, header, log_row, word

ACCOUNTS = [address(0), *(word("account", n)[:42] for n in range(70))]
WIDE_TOKEN, LATE_TOKEN, UNLISTED_TOKEN = (word("token", n)[:42] for n in range(3))
AMOUNTS = (0, 1, 5, 5, 10**18, 10**21, 2 * 10**21, 10**26, 10**27 - 1)
LARGE_AMOUNTS = (0, 1, 10**26, 2**120 - 1, 2**120, 10**38, 10**52, 10**77, MAX_AMOUNT)
# Block offsets at the day, week, month and chunk boundaries.
BLOCK_OFFSETS = (
    0,
    1,
    999,
    1000,
    7200,
    7201,
    50400,
    50401,
    99999,
    100000,
    216000,
    216001,
)
BLOCKS = sorted(
    START_BLOCK + base + offset
    for base in (-1, 400000, 3200000)
    for offset in BLOCK_OFFSETS
)
HEAD_BLOCK = START_BLOCK + 3300000


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write all input tables as Parquet. If `seed` is None, only `token_contracts` has rows."""
    tables = _TestDataGenerator(seed).tables()
    for name, ddl in schemas.BY_TABLE.items():
        records = tables[name] if seed is not None or name == "token_contracts" else []
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _TestDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        history = self.history(AMOUNTS, per_block=18)
        event_rows = self.stored_events(
            [entry for entry in history if entry[0] < BLOCKS[-7]]
        )
        return {
            "chain_events": event_rows,
            "raw_logs": self.raw_logs(history),
            "decoded_logs": self.decoded_logs(history),
            "block_headers": self.headers(),
            "account_probes": self.probes(),
            "account_labels": self.labels(),
            "token_contracts": [
                {"contract": STORED_TOKEN, "start_block": START_BLOCK, "decimals": 0},
                {"contract": NEW_TOKEN, "start_block": START_BLOCK},
                {"contract": WIDE_TOKEN, "start_block": BLOCKS[5], "decimals": 24},
                {"contract": LATE_TOKEN, "start_block": HEAD_BLOCK + 1},
            ],
            "vote_snapshots": [
                {"snapshot_id": 9 - index, "block_number": block}
                for index, block in enumerate(
                    [5, *self.sample(BLOCKS, 5), *[BLOCKS[12]] * 2, 10**8]
                )
            ],
            "range_requests": self.requests(),
            "payload_searches": self.searches(),
            "node_faults": self.faults(),
        }

    def odds(self, probability: float) -> bool:
        return self.random() < probability

    def account(self) -> str:
        return self.choice(ACCOUNTS[: self.choice([3, 14, None])])

    def respell(self, hex_string: str) -> str:
        return self.choice(
            [hex_string, hex_string, "0x" + hex_string[2:].upper(), hex_string.upper()]
        )

    def history(self, amounts: tuple[int, ...], per_block: int) -> list[tuple]:
        def generate_value(event: abi.EventDefinition, arg_type: ArgumentType):
            if arg_type is ArgumentType.AMOUNT:
                return self.choice(LARGE_AMOUNTS if event is abi.APPROVAL else amounts)
            return (
                self.account()
                if arg_type is ArgumentType.ADDRESS
                else word(self.random())
            )

        entries, transfers = [], []
        for block, log_index in itertools.product(BLOCKS, range(per_block)):
            [event] = self.choices(abi.TOKEN_EVENTS, (40, 14, 14, 6, 6, 1, 1))
            values = [
                generate_value(event, argument.kind) for argument in event.arguments
            ]
            if event is abi.TRANSFER:
                if transfers and self.odds(0.15):
                    receiver, sender, amount = self.choice(transfers[-30:])
                    values = [sender, receiver, amount]
                transfers.append(values)
            entries.append((block, log_index, event, *values))
        return entries

    def stored_events(self, history: list[tuple]) -> list[dict]:
        event_rows = []
        for entry in history:
            row = event_row(*entry)
            row["args"] = self.payload(json.loads(row["args"]))
            row["address"] = self.respell(row["address"])
            timestamp = row["block_timestamp"]
            row["block_timestamp"] = self.choices(
                [timestamp, None, timestamp + 5], (40, 2, 1)
            )[0]
            if self.odds(0.02):
                row["event_type"] = self.choice(["transfer", "", "Paused"])
            if self.odds(0.95):
                event_rows.append(row)
            if self.odds(0.05):
                event_rows.append(
                    row
                    | {
                        column: row[column][2:].upper()
                        for column in ("transaction_hash", "block_hash")
                    }
                )
            if self.odds(0.03):
                fork_hashes = {
                    "transaction_hash": word("fork", entry),
                    "block_hash": word("fork", entry[0]),
                }
                event_rows.append(
                    event_row(*entry[:2], *self.choice(history)[2:], **fork_hashes)
                )
        self.shuffle(event_rows)
        created_at_values = [
            None,
            datetime(2022, 12, 31, 23, tzinfo=UTC),
            datetime(2023, 1, 1, tzinfo=UTC),
        ]
        return [
            row | {"id": 3 * index + 1, "created_at": self.choice(created_at_values)}
            for index, row in enumerate(event_rows)
        ]

    def payload(self, args: dict) -> str:
        args = {
            name: self.respell(v) if isinstance(v, str) else v
            for name, v in args.items()
        }
        name = self.choice(list(args))
        value = args[name]
        if self.odds(0.1) and isinstance(value, int):
            args[name] = str(value).zfill(self.choice([1, 40, 78, 79]))
        elif self.odds(0.08):
            args[name] = self.choice(
                [None, "", f"{value} ", f"{value}\n", -1, 1.5, "0x1f", "٣", [value]]
            )
        elif self.odds(0.02):
            args["nested"] = {name: args.pop(name)}
        elif self.odds(0.02):
            return json.dumps(self.choice([[args], "text", 7, None]))
        if self.odds(0.1):
            args["memo"] = self.choice(
                ['"to": \\ -0 ñ' * 120, True, None, "[1]", [1], "Hello"]
            )
        return json.dumps(args, ensure_ascii=self.odds(0.5))

    def raw_logs(self, history: list[tuple]) -> list[dict]:
        history_by_token = {
            STORED_TOKEN: [entry for entry in history if entry[0] > BLOCKS[-15]],
            NEW_TOKEN: self.history(AMOUNTS, 5),
            **{
                t: self.history(LARGE_AMOUNTS, 3)
                for t in (WIDE_TOKEN, LATE_TOKEN, UNLISTED_TOKEN)
            },
        }
        logs = []
        for token_index, (token, entries) in enumerate(history_by_token.items()):
            for block, log_index, *event_fields in entries:
                row = self.damage(
                    log_row(
                        block,
                        100 * token_index + log_index,
                        *event_fields,
                        address=self.respell(token),
                    )
                )
                logs += [row] * self.choices([1, 3], (9, 1))[0]
                if self.odds(0.08):
                    fork_block = block + self.choice([-1, 0, 1])
                    logs.append(
                        row
                        | {
                            "block_number": fork_block,
                            "block_hash": word("fork", block),
                        }
                    )
        self.shuffle(logs)
        return logs

    def damage(self, log: dict) -> dict:
        topics = [self.respell(topic) for topic in log["topics"]]
        data = self.respell(log["data"])
        log |= {
            "topics": topics,
            "data": data,
            "transaction_hash": self.respell(log["transaction_hash"]),
        }
        invalid_topics = (None, topics[-1] + "\n", "0x" + "g" * 64)
        invalid_data = (None, "", data + "00", data[:-1], data + "\n", data[:-2] + "é")
        corruptions = [
            *({"topics": t} for t in (None, [], [None], [word(1)], [*topics, word(2)])),
            *({"topics": [*topics[:-1], topic]} for topic in invalid_topics),
            *({"data": d} for d in invalid_data),
            *({"transaction_hash": h} for h in (None, word(3)[2:], word(3) + "0")),
            {"transaction_index": None},
        ]
        return log | self.choice(corruptions) if self.odds(0.15) else log

    def decoded_logs(self, history: list[tuple]) -> list[dict]:
        logs = []
        for arrival_id in range(150):
            row = event_row(*self.choice(history[-150:]))
            row |= {
                column: bytes.fromhex(row[column][2:])
                for column in ("transaction_hash", "block_hash")
            }
            row |= {
                "event_name": row["event_type"],
                "address": self.respell(row["address"]),
            }
            corruptions = [
                {
                    self.choice(
                        ["args", "event_name", "log_index", "block_hash", "address"]
                    ): None
                },
                *({"event_name": "é" * length} for length in (0, 50, 51)),
                *({"transaction_hash": b"\xab" * length} for length in (0, 33)),
                {"address": row["address"] + "0"},
                *(
                    {"args": a}
                    for a in (row["args"][:-1], row["args"] + "{}", "[]", "", " {} ")
                ),
            ]
            row |= self.choice(corruptions) if self.odds(0.2) else {}
            logs.append(
                row | {"arrival_id": arrival_id, "batch_id": self.randrange(30)}
            )
        return logs

    def headers(self) -> list[dict]:
        return [
            header(HEAD_BLOCK),
            *(header(b) for b in BLOCKS if b < HEAD_BLOCK and self.odds(0.8)),
        ]

    def probes(self) -> list[dict]:
        def fuzz_address(account: str) -> str | None:
            edge_cases = [None, account[2:], f" {account}", address(999)]
            return self.choice(edge_cases) if self.odds(0.2) else self.respell(account)

        blocks = [None, -1, 0, 2**62, *BLOCKS, *(block - 1 for block in BLOCKS)]
        return [
            {
                "probe_id": probe_id,
                "address": fuzz_address(self.account()),
                "block_number": self.choice(blocks),
            }
            for probe_id in range(200)
        ]

    def labels(self) -> list[dict]:
        categories = [None, "holder", "trader", "farmer", "deposit", "bot"]
        fixed_labels = [
            (1, "exchange"),
            (1, "scam"),
            (2, "pool"),
            (7, "treasury"),
            (8, "scam"),
            (9, "scam"),
        ]
        labels = fixed_labels + [
            (self.randrange(len(ACCOUNTS)), self.choice(categories)) for _ in range(60)
        ]
        return [
            {"address": self.respell(ACCOUNTS[index]), "category": category}
            for index, category in labels
        ]

    def requests(self) -> list[dict]:
        block_bounds = [None] * 12 + [0, 2**62, *BLOCKS]
        return [
            {
                "request_id": request_id,
                "event_type": self.choice(
                    [None, None, "Transfer", "transfer", "Claim"]
                ),
                "contract": self.choice([None, self.respell(STORED_TOKEN), NEW_TOKEN]),
                "from_block": self.choice(block_bounds),
                "to_block": self.choice(block_bounds),
            }
            for request_id in range(30)
        ]

    def faults(self) -> list[dict]:
        columns = ("request", "contract", "event_type", "from_block", "to_block")
        fault_rules = [
            ("logs", NEW_TOKEN.upper(), "DelegateChanged", None, None),
            ("logs", None, "DelegateChanged", BLOCKS[9], BLOCKS[9]),
            ("logs", None, None, HEAD_BLOCK, START_BLOCK),
            ("logs", None, "Paused", None, None),
            ("block", UNLISTED_TOKEN, "Claim", BLOCKS[3], BLOCKS[6]),
            ("trace", None, None, None, None),
        ]
        return [
            dict(zip(columns, rule), fault_id=9 - index, error=f'fault "{index}" é')
            for index, rule in enumerate(fault_rules)
        ]

    def searches(self) -> list[dict]:
        key_filters = [
            None,
            [],
            ["memo"],
            ["to", "to"],
            ["Value"],
            [None],
            ["from", "owner"],
            [""],
        ]
        key_value_pairs = [
            ("memo", "true"),
            ("memo", "[1]"),
            ("memo", "hELLO"),
            ("memo", None),
            ("value", "5"),
            ("value", "1.5"),
            ("value", ""),
            ("value", str(MAX_AMOUNT)),
            ("value", str(MAX_AMOUNT - 1)),
            ("to", ACCOUNTS[1].upper()),
        ]
        pair_filters = [
            [dict(zip(("arg_name", "arg_value"), pair))] for pair in key_value_pairs
        ]
        searches = [(keys, None) for keys in key_filters] + [
            (None, pairs) for pairs in pair_filters
        ]
        searches += [
            ([], []),
            (["from"], pair_filters[4] + pair_filters[-1] * 2),
            (["to", None], pair_filters[4]),
        ]
        return [
            {"search_id": index, "has_keys": keys, "has_pairs": pairs}
            for index, (keys, pairs) in enumerate(searches)
        ]
