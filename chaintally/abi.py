"""ABI event definitions: each event's arguments and their location in a log."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum


class ArgumentType(Enum):
    """Supported ABI argument types. Each fits in one 32-byte word."""

    ADDRESS = "address"
    AMOUNT = "uint256"
    WORD = "bytes32"


@dataclass(frozen=True)
class EventArgument:
    """An event argument, stored in the log's topics if indexed and in its data otherwise."""

    name: str
    kind: ArgumentType
    indexed: bool = False


@dataclass(frozen=True)
class EventDefinition:
    """An event type. ``signature`` is the lower-case first topic of its logs."""

    name: str
    signature: str
    arguments: tuple[EventArgument, ...]

    @property
    def topic_arguments(self) -> tuple[EventArgument, ...]:
        return tuple(argument for argument in self.arguments if argument.indexed)

    @property
    def data_arguments(self) -> tuple[EventArgument, ...]:
        return tuple(argument for argument in self.arguments if not argument.indexed)


def parse_abi_events(
    abi: Iterable[Mapping], signatures: Mapping[str, str]
) -> tuple[EventDefinition, ...]:
    """Build definitions from a parsed ABI for the events in ``signatures`` (name to topic 0)."""

    def parse_argument(entry: Mapping) -> EventArgument:
        is_uint = entry["type"].rstrip("0123456789") == "uint"
        kind = ArgumentType.AMOUNT if is_uint else ArgumentType(entry["type"])
        return EventArgument(entry["name"], kind, entry.get("indexed", False))

    inputs = {
        entry["name"]: entry["inputs"] for entry in abi if entry.get("type") == "event"
    }
    return tuple(
        EventDefinition(
            name, signature.lower(), tuple(map(parse_argument, inputs[name]))
        )
        for name, signature in signatures.items()
    )


def _address_argument(name: str) -> EventArgument:
    return EventArgument(name, ArgumentType.ADDRESS, indexed=True)


def _amount_argument(name: str) -> EventArgument:
    return EventArgument(name, ArgumentType.AMOUNT)


# The events of an ERC-20 voting token with an airdrop. Each signature is the Keccak-256 hash of
# the event's name and argument types.
TRANSFER = EventDefinition(
    "Transfer",
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    (_address_argument("from"), _address_argument("to"), _amount_argument("value")),
)
DELEGATE_CHANGED = EventDefinition(
    "DelegateChanged",
    "0x3134e8a2e6d97e929a7e54011ea5485d7d196dd5f0ba4d4ef95803e8e3fc257f",
    (
        _address_argument("delegator"),
        _address_argument("fromDelegate"),
        _address_argument("toDelegate"),
    ),
)
DELEGATE_VOTES_CHANGED = EventDefinition(
    "DelegateVotesChanged",
    "0xdec2bacdd2f05b59de34da9b523dff8be42e5e38e818c82fdb0bae774387a724",
    (
        _address_argument("delegate"),
        _amount_argument("previousBalance"),
        _amount_argument("newBalance"),
    ),
)
APPROVAL = EventDefinition(
    "Approval",
    "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
    (
        _address_argument("owner"),
        _address_argument("spender"),
        _amount_argument("value"),
    ),
)
CLAIM = EventDefinition(
    "Claim",
    "0x47cee97cb7acd717b3c0aa1435d004cd5b3c8c57d70dbceb4e4458bbd60e39d4",
    (_address_argument("claimant"), _amount_argument("amount")),
)
MERKLE_ROOT_CHANGED = EventDefinition(
    "MerkleRootChanged",
    "0x1b930366dfeaa7eb3b325021e4ae81e36527063452ee55b86c95f85b36f4c31c",
    (EventArgument("merkleRoot", ArgumentType.WORD),),
)
OWNERSHIP_TRANSFERRED = EventDefinition(
    "OwnershipTransferred",
    "0x8be0079c531659141344cd1fd0a4f28419497f9722a3daafe3b4186f6b6457e0",
    (_address_argument("previousOwner"), _address_argument("newOwner")),
)

# Balances and voting power are derived from the core events.
CORE_EVENTS = (TRANSFER, DELEGATE_CHANGED, DELEGATE_VOTES_CHANGED)
TOKEN_EVENTS = (
    *CORE_EVENTS,
    APPROVAL,
    CLAIM,
    MERKLE_ROOT_CHANGED,
    OWNERSHIP_TRANSFERRED,
)
