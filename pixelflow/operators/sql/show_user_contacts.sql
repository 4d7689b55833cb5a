SELECT * FROM user_contacts_prior
