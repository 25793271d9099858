"""DataFrame -> DataFrame operators. None of them runs an action, except
the level-by-level graph walks in :mod:`glosswork.operators.graph`."""
