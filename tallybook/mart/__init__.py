"""Business rules of the loan mart, implemented as DataFrame transformations."""
