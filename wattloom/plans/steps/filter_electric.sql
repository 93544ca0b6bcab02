SELECT * FROM appliances WHERE powertype = 'electric'
