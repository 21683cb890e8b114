"""Brute-force reference implementations used to verify the distributed versions."""

import math


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings, in code points."""
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def cosine_similarity(left, right):
    """Return the cosine similarity of two Counters of feature weights."""
    norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
    return (
        sum(weight * right[feature] for feature, weight in left.items()) / norm_product
    )
