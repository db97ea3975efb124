"""A small test ledger whose expected results can be verified by hand."""

from chaintally.abi import DELEGATE_CHANGED as DELEGATES
from chaintally.abi import DELEGATE_VOTES_CHANGED as VOTES
from chaintally.abi import TRANSFER
from tests.support import address

Z, A, B, C, D, E, X, Y = map(address, (0, 1, 2, 3, 4, 5, 8, 9))
# Overflows a long and cannot be represented exactly as a double.
N = 10**26 + 1

ENTRIES = [
    (100, 0, TRANSFER, Z, A, N),
    (100, 1, TRANSFER, A, B, 30),
    (100, 2, DELEGATES, A, Z, X),
    (100, 3, VOTES, X, 0, N - 30),
    (101, 0, TRANSFER, A, C, 30),
    (101, 1, TRANSFER, A, D, 5),
    (101, 2, VOTES, X, N - 30, N - 65),
    (102, 0, TRANSFER, B, B, 7),
    (102, 1, DELEGATES, B, Z, X),
    (102, 2, VOTES, X, N - 65, N - 35),
    (102, 3, DELEGATES, B, X, Y),
    (102, 4, VOTES, X, N - 35, N - 65),
    (102, 5, VOTES, Y, 0, 30),
    (103, 0, TRANSFER, D, Z, 5),
    (103, 1, DELEGATES, E, Z, Y),
    (104, 0, DELEGATES, D, Z, X),
    (104, 1, DELEGATES, D, X, Z),
]

# Expected rows for the six views, excluding last_refreshed and with amounts as integers.
_EXPECTED_VIEWS = {
    "token_balances": [
        (Z, 100, -N, 1),
        (Z, 103, 5 - N, 2),
        (A, 100, N - 30, 3),
        (A, 101, N - 65, 4),
        (B, 100, 30, 5),
        (B, 102, 30, 6),
        (C, 101, 30, 7),
        (D, 101, 5, 8),
        (D, 103, 0, 9),
    ],
    "current_token_balances": [
        (Z, 103, 5 - N),
        (A, 101, N - 65),
        (B, 102, 30),
        (C, 101, 30),
        (D, 103, 0),
    ],
    "top_1000_holders": [(A, N - 65, 101, 1), (B, 30, 102, 2), (C, 30, 101, 3)],
    "delegate_power": [
        (X, N - 30, 100, 1200, 3),
        (X, N - 65, 101, 1212, 2),
        (X, N - 35, 102, 1224, 2),
        (X, N - 65, 102, 1224, 4),
        (Y, 30, 102, 1224, 5),
    ],
    "current_delegate_power": [(X, N - 65, 102, 1224, 4), (Y, 30, 102, 1224, 5)],
    "current_delegations": [
        (A, N - 65, X, Z, 1200),
        (B, 30, Y, X, 1224),
        (D, 0, Z, X, 1248),
        (E, 0, Y, Z, 1236),
    ],
}


def expected_view(name: str) -> set[tuple]:
    amount_idx = 2 if name.endswith("token_balances") else 1
    return {
        (*row[:amount_idx], str(row[amount_idx]), *row[amount_idx + 1 :])
        for row in _EXPECTED_VIEWS[name]
    }


def assert_views(snapshot) -> None:
    for name, expected in _EXPECTED_VIEWS.items():
        actual = snapshot.read(name).drop("last_refreshed").collect()
        assert len(actual) == len(expected) and set(
            map(tuple, actual)
        ) == expected_view(name), name
