"""DataFrame operators that Spark lacks, or implements only by sending each key to a single task.

The operators are domain-agnostic and return exact results even under heavy key skew.
"""
