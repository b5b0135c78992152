"""DataFrame transformations. They read no paths and compose with ``DataFrame.transform``."""
