"""Reports on calls, customers and the data lake, implemented as DataFrame transformations."""
