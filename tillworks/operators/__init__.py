"""Storage-agnostic DataFrame-to-DataFrame transformations.

Any key may be heavily skewed. Operators therefore aggregate before they shuffle, and use
``joins``, ``numbering`` and ``quantiles`` where a plain join, window or ``percentile`` would send a whole
group to one task.
"""
