"""Reports and jobs bound to the named tables of a folder, one function each."""
