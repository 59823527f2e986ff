"""Storage-agnostic DataFrame-to-DataFrame transformations.

Most are lazy. Those that iterate or reuse an expensive result first write it to the cluster's
shared directory with :func:`roadpace.sources.scratch.materialize`.
"""
