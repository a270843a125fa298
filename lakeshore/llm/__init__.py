"""Operators that prepare text corpora for training language models.

One module per operator; ``words``, ``tables`` and ``components`` hold what
several of them share.  Python in these modules runs inside tasks on Arrow
batches; Spark partitions, shuffles and joins the work.
"""
