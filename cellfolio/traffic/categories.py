"""Usage categories, defined by application type and subtype."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class AppCategory:
    """Rules that match applications to a usage category.

    Attributes:
        types: application types that match regardless of subtype.
        subtypes: the subtypes to include for each type.
        all_subtypes_but: the subtypes to exclude for each type; any other non-null subtype matches.
    """

    types: Collection[int] = ()
    subtypes: Mapping[int, Collection[int]] = field(default_factory=dict)
    all_subtypes_but: Mapping[int, Collection[int]] = field(default_factory=dict)

    @property
    def condition(self) -> str:
        """SQL predicate matching records on numeric type ``app`` and exact ``app_subtype``."""
        predicates = [f"app = {app_type:d}" for app_type in self.types]
        for operator, rules in (
            ("IN", self.subtypes),
            ("NOT IN", self.all_subtypes_but),
        ):
            for app_type, codes in rules.items():
                quoted_codes = ", ".join(f"'{code:d}'" for code in codes)
                predicates.append(
                    f"app = {app_type:d} AND app_subtype {operator} ({quoted_codes})"
                )
        return " OR ".join(predicates)


def _inclusive_range(first: int, last: int) -> range:
    return range(first, last + 1)


# The operator's mapping from probe application codes to usage categories.
SHOPPING = AppCategory(
    types=[9],
    subtypes={
        15: [
            3,
            6,
            8,
            11,
            14,
            15,
            16,
            26,
            64,
            69,
            70,
            71,
            81,
            91,
            92,
            93,
            97,
            98,
            101,
            102,
            104,
        ],
        17: [2, 98],
    },
)
NEWS = AppCategory(
    subtypes={
        2: [2, 19, 34, 44, 45, 46, 47, 48, 53, 54, 56, 57, 58, 59, 60, 62, 63],
        15: [*_inclusive_range(30, 47), *_inclusive_range(76, 80)],
    },
)
GAMES = AppCategory(types=[8], subtypes={15: _inclusive_range(117, 126), 17: [32, 85]})
VIDEOS = AppCategory(
    types=[5],
    subtypes={
        12: [2, 6, 7, 10, 11, 12, 15, 21, 22, 23, 25],
        17: [30, 51, 99],
        19: [52, 76, 111],
    },
)
SOCIAL = AppCategory(
    types=[1, 3, 11, 13, 14],
    subtypes={17: [3, 19, 28, 71, 76, 81, 92], 19: [18, 119]},
)
NAMED_CATEGORIES = {
    "shopping": SHOPPING,
    "news": NEWS,
    "games": GAMES,
    "videos": VIDEOS,
    "socialities": SOCIAL,
}


def _get_categorized_subtypes(app_type: int) -> list[int]:
    categories = NAMED_CATEGORIES.values()
    return sorted(
        code for category in categories for code in category.subtypes.get(app_type, ())
    )


# For types split by subtype, "others" matches the subtypes not in a named category. For type 19 it
# excludes only the video subtypes, so that type's two social subtypes count in both categories.
CATEGORIES = {
    **NAMED_CATEGORIES,
    "others": AppCategory(
        types=[4, 6, 7, 10, 16, 18],
        all_subtypes_but={
            **{
                app_type: _get_categorized_subtypes(app_type)
                for app_type in (2, 12, 15, 17)
            },
            19: VIDEOS.subtypes[19],
        },
    ),
}
