"""Models of fares, durations, tips and demand.

Each model is fitted on an aggregate of its full training set, so training takes only one or two
passes over the data regardless of the number of iterations.
"""
