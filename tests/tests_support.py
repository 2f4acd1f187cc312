"""Inputs shared by several tests."""

# Made-up records for the test, not real register content.
GOLDEN = [
    """<FICHE>
    <ID_FICHE>001</ID_FICHE>
    <NUMERO_FICHE> RNCP1 </NUMERO_FICHE>
    <INTITULE>&#160;Pâtissier&#9;</INTITULE>
    <INTITULE>ignored</INTITULE>
    <ABREGE><CODE>CAP</CODE><LIBELLE>Certificat</LIBELLE></ABREGE>
    <NOMENCLATURE_EUROPE><NIVEAU>NIV3</NIVEAU></NOMENCLATURE_EUROPE>
    <DATE_DECISION>2024-13-45T10:00</DATE_DECISION>
    <DATE_EFFET>01/02/2020</DATE_EFFET>
    <ACTIF>Oui</ACTIF>
    <ACTIVITES_VISEES><![CDATA[ <p>Cuire</p> ]]></ACTIVITES_VISEES>
    <SI_JURY_FI><ACTIF>Non</ACTIF><COMPOSITION>Jury A</COMPOSITION></SI_JURY_FI>
    <SI_JURY_VAE><ACTIF>Oui</ACTIF><COMPOSITION>Jury B</COMPOSITION></SI_JURY_VAE>
    <STATISTIQUES_PROMOTIONS>
      <STATISTIQUES_PROMOTION><ANNEE>2020</ANNEE><NOMBRE_CERTIFIES>007</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
      <STATISTIQUES_PROMOTION><NOMBRE_CERTIFIES>9</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
      <STATISTIQUES_PROMOTION><ANNEE>2022</ANNEE><NOMBRE_CERTIFIES>-3</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
      <STATISTIQUES_PROMOTION><ANNEE>2020</ANNEE><NOMBRE_CERTIFIES>0</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
    </STATISTIQUES_PROMOTIONS>
    <CODES_ROME><ROME><CODE>D1104</CODE></ROME><ROME><LIBELLE>no code</LIBELLE></ROME></CODES_ROME>
    <CORRESPONDANCES>
      <CORRESPONDANCE><DESTINATION><NUMERO_FICHE>RS9</NUMERO_FICHE></DESTINATION></CORRESPONDANCE>
      <CORRESPONDANCE/>
      <CORRESPONDANCE><DESTINATION><NUMERO_FICHE>RS2</NUMERO_FICHE></DESTINATION></CORRESPONDANCE>
      <CORRESPONDANCE><DESTINATION><NUMERO_FICHE>RS9</NUMERO_FICHE></DESTINATION></CORRESPONDANCE>
    </CORRESPONDANCES>
    <PUBLICATION_DECRET_AUTRE><PUBLICATION_JO><TITRE>B</TITRE></PUBLICATION_JO></PUBLICATION_DECRET_AUTRE>
    <PUBLICATION_DECRET_GENERAL>
      <PUBLICATION_JO><TITRE>A</TITRE><DATE_PUBLICATION_JO>2019-03-04</DATE_PUBLICATION_JO></PUBLICATION_JO>
    </PUBLICATION_DECRET_GENERAL>
    <CERTIFICATEURS>
      <CERTIFICATEUR><SIRET_CERTIFICATEUR>01</SIRET_CERTIFICATEUR><NOM_CERTIFICATEUR>First</NOM_CERTIFICATEUR></CERTIFICATEUR>
      <CERTIFICATEUR><SIRET_CERTIFICATEUR>01</SIRET_CERTIFICATEUR><SITE_INTERNET>lost.example</SITE_INTERNET></CERTIFICATEUR>
      <CERTIFICATEUR><NOM_CERTIFICATEUR>X</NOM_CERTIFICATEUR></CERTIFICATEUR>
      <CERTIFICATEUR><NOM_CERTIFICATEUR>Y</NOM_CERTIFICATEUR></CERTIFICATEUR>
    </CERTIFICATEURS>
    <PARTENAIRES>
      <PARTENAIRE><NOM_PARTENAIRE>P</NOM_PARTENAIRE><SIRET_PARTENAIRE>012 345</SIRET_PARTENAIRE></PARTENAIRE>
      <PARTENAIRE><NOM_PARTENAIRE>P</NOM_PARTENAIRE><SIRET_PARTENAIRE>012 345</SIRET_PARTENAIRE></PARTENAIRE>
      <PARTENAIRE/>
    </PARTENAIRES>
    <BLOCS_COMPETENCES><BLOC_COMPETENCES><CODE>BC01</CODE><LIBELLE>Bases</LIBELLE></BLOC_COMPETENCES></BLOCS_COMPETENCES>
  </FICHE>""",
    """<FICHE><NUMERO_FICHE>RS2</NUMERO_FICHE><ACTIF>oui</ACTIF>
    <SI_JURY_FC><ACTIF>Non</ACTIF></SI_JURY_FC><CODES_ROME/><PARTENAIRES/></FICHE>""",
    """<FICHE><NUMERO_FICHE> </NUMERO_FICHE>
    <PARTENAIRES><PARTENAIRE><NOM_PARTENAIRE>dropped</NOM_PARTENAIRE></PARTENAIRE></PARTENAIRES></FICHE>""",
]

# The same records as one export file, with its root element and version header.
GOLDEN_EXPORT = ('<?xml version="1.0" encoding="UTF-8"?>\n<FICHES>\n  <VERSION_FLUX>4.1</VERSION_FLUX>\n'
                 + "\n".join(GOLDEN) + "\n</FICHES>\n")
