FROM {uncovered_instalments counted once}
