"""Business logic implemented as DataFrame transformations.

``keyed``, ``numbering``, ``chains`` and ``ordered_fold`` are skew-resistant building blocks that prevent a hot
key from being processed by a single task. Each of the other modules covers one business domain.
"""
