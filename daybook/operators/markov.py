"""Markov chains over transition counts that have already been aggregated in Spark.

``transitions_df`` has one row per group, ``state`` and ``target``, with a ``weight``. The state
space is small (statuses, for example), so each group is one small matrix at any data volume.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def project_distribution(
    transitions_df: DataFrame, group_col: str, steps: int
) -> DataFrame:
    """Return the ``mass`` in each state at every step from 0 to ``steps``.

    A state's initial mass is the sum of ``mass`` over its rows. Rows with a null target are not
    transitions, and states with no outgoing transitions are absorbing.
    """

    def project_group(transitions_pdf: pd.DataFrame) -> pd.DataFrame:
        states, probabilities = _transition_matrix(transitions_pdf)
        probabilities += np.diag(~probabilities.any(axis=1))
        initial_mass = (
            transitions_pdf.groupby("state")["mass"].sum().reindex(states, fill_value=0)
        )
        distributions = [initial_mass.to_numpy(float)]
        for _ in range(steps):
            distributions.append(distributions[-1] @ probabilities)
        index = pd.MultiIndex.from_product(
            [range(steps + 1), states], names=["step", "state"]
        )
        projection = {
            group_col: transitions_pdf[group_col].iloc[0],
            "mass": np.concatenate(distributions),
        }
        return pd.DataFrame(projection, index=index).reset_index()

    schema = f"{group_col} {dict(transitions_df.dtypes)[group_col]}, step long, state string, mass double"
    return transitions_df.groupBy(group_col).applyInPandas(project_group, schema)


def solve_steady_state(
    transitions_df: DataFrame, group_col: str, damping: float
) -> DataFrame:
    """Solve exactly for the stationary distribution, returned as each state's ``share``.

    As in PageRank, each step sends the fraction ``damping`` of a state's share along its
    transitions and distributes the rest uniformly over all states. A state with no outgoing
    transitions distributes its entire share uniformly.
    """

    def solve_group(transitions_pdf: pd.DataFrame) -> pd.DataFrame:
        states, probabilities = _transition_matrix(transitions_pdf)
        n = len(states)
        probabilities[~probabilities.any(axis=1)] = 1 / n
        shares = np.linalg.solve(
            np.eye(n) - damping * probabilities.T, np.full(n, (1 - damping) / n)
        )
        return pd.DataFrame(
            {
                group_col: transitions_pdf[group_col].iloc[0],
                "state": states,
                "share": shares,
            }
        )

    schema = f"{group_col} {dict(transitions_df.dtypes)[group_col]}, state string, share double"
    return transitions_df.groupBy(group_col).applyInPandas(solve_group, schema)


def _transition_matrix(transitions_pdf: pd.DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Return the states and transition matrix. States with no outgoing transitions get zero rows."""
    valid_pdf = transitions_pdf.dropna(subset="target")
    states = pd.Index(sorted({*transitions_pdf["state"], *valid_pdf["target"]}))
    weights = np.zeros((len(states), len(states)))
    weights[
        states.get_indexer(valid_pdf["state"]), states.get_indexer(valid_pdf["target"])
    ] = valid_pdf["weight"]
    row_sums = weights.sum(axis=1, keepdims=True)
    return states, weights / np.where(row_sums > 0, row_sums, 1)
