"""DataFrame -> DataFrame transforms, usable with ``DataFrame.transform``."""
