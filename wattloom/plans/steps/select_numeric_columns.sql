SELECT * EXCLUDE (type, secondarytype, trvs, clothesdrying, othertype) FROM rooms
