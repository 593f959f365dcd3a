"""Pure DataFrame -> DataFrame transforms, one module per dataset."""
